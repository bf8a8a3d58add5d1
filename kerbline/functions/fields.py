"""Split CSV lines into fields and cast them, without raising errors on malformed input.

These expressions run in generated code at about twice the speed of ``from_csv``. They also expose the raw
fields for validation, and accept lines with any number of commas, unlike ``from_csv``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. The capture group excludes enclosing quotes; "" is an escaped quote.
_FIELD_PATTERN = r'"?((?<=")[^"]*+(?:""[^"]*+)*+(?=",)|[^,]*+)"?,'

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.expr(
        f"if(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"
    )


def split_fields(line: str) -> Column:
    """Split a line on commas outside double quotes, removing the enclosing quotes from each field."""
    return F.expr(
        f"""if(contains({line}, '"'), regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'), split({line}, ','))"""
    )


def parse_field(field: str, data_type: str) -> Column:
    """Parse ``field`` (a column name or SQL expression) as ``data_type``, returning null if empty or malformed."""
    if data_type == "string":
        return F.expr(
            f"""CASE WHEN {field} != '' THEN replace({field}, '""', '"') END"""
        )
    # A cast alone would accept "2024-02" as a timestamp and "7f" as a double.
    format_checks = {
        "timestamp_ntz": f"{field} RLIKE r'{_TIMESTAMP_PATTERN}'",
        "double": f"right({field}, 1) NOT IN ('', 'd', 'D', 'f', 'F')",
    }
    is_well_formed = format_checks.get(data_type, f"{field} != ''")
    return F.expr(
        f"CASE WHEN {is_well_formed} THEN try_cast({field} AS {data_type}) END"
    )
