"""Profile archived CSV files, given as one row per line: ``file_name``, ``line_no`` and ``line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import split_fields, parse_field
from kerbline.storage.workspace import store

# Numeric types widen from int to bigint to double. Timestamps are not numeric, and every type widens to string.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(5)


def _split_headers(file_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into headers (the first line of each file) and data lines."""
    header_keys = store(
        file_lines.groupBy("file_name").agg(F.min("line_no").alias("line_no")),
        "first-lines",
    ).for_join()
    # Including the line number in the join key avoids skew from one very large file.
    join_keys = ["file_name", "line_no"]
    return file_lines.join(header_keys, join_keys, "left_semi"), file_lines.join(
        header_keys, join_keys, "left_anti"
    )


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", F.posexplode(split_fields("line")).alias("field_no", "text")
    )


def _infer_value_type() -> Column:
    def parses_as(data_type: str) -> Column:
        return F.isnotnull(parse_field("text", data_type))

    # Failed casts are slow, so screen out most invalid values with a regex first.
    is_integer = F.col("text").rlike(r"\A-?\d++\z")
    is_decimal = F.col("text").rlike(r"\A[-+]?[\d.]++([eE][-+]?\d++)?\z")
    return (
        F.when(
            is_integer,
            F.when(parses_as("int"), _INT)
            .when(parses_as("bigint"), _BIGINT)
            .otherwise(_DOUBLE),
        )
        .when(is_decimal & parses_as("double"), _DOUBLE)
        .when(parses_as("timestamp_ntz"), _TIMESTAMP)
        .otherwise(_STRING)
    )


def infer_column_types(file_lines: DataFrame) -> DataFrame:
    """Return the non-empty value count and narrowest compatible type for each file and header field.

    This shows which files would cause schema drift if the schema were inferred rather than declared: one malformed
    value is enough. All files are profiled together rather than in one inference job per file.
    """
    headers, data_lines = _split_headers(file_lines)
    profiles = (
        _fields(data_lines)
        .filter("text != ''")
        .withColumn("kind", _infer_value_type())
        .groupBy("file_name", "field_no")
        .agg(
            F.count("*").alias("filled"),
            F.min("kind").alias("lowest"),
            F.max("kind").alias("highest"),
        )
    )
    inferred_type = (
        F.when(F.col("highest") == _INT, "int")
        .when(F.col("highest") == _BIGINT, "bigint")
        .when(F.col("highest") == _DOUBLE, "double")
        .when(
            (F.col("lowest") == _TIMESTAMP) & (F.col("highest") == _TIMESTAMP),
            "timestamp",
        )
        .otherwise("string")
    )
    return (
        _fields(headers)
        .join(profiles, ["file_name", "field_no"], "left")
        .select(
            "file_name",
            "field_no",
            F.coalesce(parse_field("text", "string"), F.lit("")).alias("column_name"),
            F.coalesce("filled", F.lit(0)).alias("filled"),
            inferred_type.alias("inferred_type"),
        )
    )
