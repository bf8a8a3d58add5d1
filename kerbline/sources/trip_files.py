"""Readers for trip CSV files, which have a header followed by one trip per line."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbline.functions.fields import strip_carriage_return
from kerbline.operators.parsing import parse_lines
from kerbline.schema import TIME_FORMAT
from kerbline.sources.file_streams import build_file_stream_reader

CSV_OPTIONS = {
    "header": True,
    # A malformed field becomes null; the rest of the line is still parsed.
    "mode": "PERMISSIVE",
    # Quotes in a quoted field are escaped by doubling; backslashes are literal.
    "escape": '"',
    "timestampNTZFormat": TIME_FORMAT,
    # The parser fails on a line with more fields than this, even in permissive mode.
    "maxColumns": 1 << 20,
    "recursiveFileLookup": True,
}

_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Use Unicode noncharacters as the delimiter and quote so the CSV reader returns each line as a single field.
_SKIP_HEADER_OPTIONS = {"header": True, "sep": "\uffff", "quote": "\ufffe"}
_ONLY_CONTROL_CHARACTERS = r"value < '!' AND value RLIKE r'\A(?! *\r?\z)[\x00- ]+\z'"


def _load_trips(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    path: str | list[str],
    keep: Sequence[str],
) -> DataFrame:
    """Read the files line by line and parse them with the same parser as the live feed.

    Only the CSV reader can skip each file's header, but it also drops lines containing only control characters.
    A plain text scan, which does no parsing, recovers those lines.
    """
    csv_lines = (
        reader_factory()
        .schema("value string")
        .options(**_LINE_OPTIONS, **_SKIP_HEADER_OPTIONS)
        .csv(path)
    )
    control_char_lines = (
        reader_factory()
        .options(**_LINE_OPTIONS)
        .text(path)
        .filter(_ONLY_CONTROL_CHARACTERS)
    )
    columns = strip_carriage_return("value").alias("line"), F.col("_metadata.file_path")
    return parse_lines(
        csv_lines.select(*columns).union(control_char_lines.select(*columns)), keep=keep
    )


def read_trip_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read typed, uncleaned trips from CSV files or directories.

    Lines end with LF or CRLF, and fields are mapped by position. Headers and lines containing only spaces are
    skipped; every other line produces one row.
    """
    return _load_trips(lambda: spark.read, path, keep=())


def read_with_inferred_schema(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types in an extra pass over the data."""
    return spark.read.options(**CSV_OPTIONS, inferSchema=True).csv(path)


def stream_trip_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of :func:`read_trip_files` with a ``file_path`` column, rate-limited by ``files_per_batch``."""
    return _load_trips(
        lambda: build_file_stream_reader(spark, files_per_batch),
        input_dir,
        keep=["file_path"],
    )
