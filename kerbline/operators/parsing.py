"""Parse a batch or streaming DataFrame of text lines into typed trip records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import split_fields, parse_field
from kerbline.schema import TRIP_COLUMNS, TRIP_HEADER, TRIP_SCHEMA


def _raw_field_sql(column: str) -> str:
    return f"get(fields, {TRIP_COLUMNS.index(column)})"


def _parse_field(column: str) -> Column:
    return parse_field(
        _raw_field_sql(column), TRIP_SCHEMA[column].dataType.simpleString()
    )


def _with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the columns in a generator to block predicate pushdown, which would repeat the parsing in filters."""
    return F.inline(F.array(F.struct(*columns)))


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = TRIP_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``line`` into one trip, even if it is malformed.

    An empty, missing or unparseable field becomes null without affecting the others; extra fields are ignored. Only
    the requested trip ``columns`` are parsed. ``keep`` names input columns to pass through.
    """
    parsed_columns = (_parse_field(column).alias(column) for column in columns)
    return lines.select(*keep, split_fields("line").alias("fields")).select(
        *keep, _with_pushdown_barrier(*parsed_columns)
    )


def diagnose_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed trip columns to each line, along with the error columns ``reason`` and ``bad_column``.

    The reason is the first of ``blank``, ``header``, ``field_count`` and ``bad_value`` that applies, or null for
    a valid line. For ``bad_value``, ``bad_column`` names the leftmost non-empty field that failed to parse.
    """
    parse_checks = ", ".join(
        f"if({name} IS NULL AND {_raw_field_sql(name)} != '', '{name}', NULL)"
        for name in TRIP_COLUMNS
    )
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(F.col("line") == TRIP_HEADER, "header")
        .when(F.size("fields") != len(TRIP_COLUMNS), "field_count")
        .when(F.isnotnull("unreadable"), "bad_value")
    )
    return (
        lines.withColumn("fields", split_fields("line"))
        .withColumns({column: _parse_field(column) for column in TRIP_COLUMNS})
        .withColumn("unreadable", F.expr(f"coalesce({parse_checks})"))
        .withColumn("reason", reason)
        .withColumn("bad_column", F.expr("if(reason = 'bad_value', unreadable, NULL)"))
        .select(
            *lines.columns,
            _with_pushdown_barrier(*TRIP_COLUMNS, "reason", "bad_column"),
        )
    )
