"""Test data builders and assertion helpers. All trips are synthetic."""

import contextlib
import io
import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.functions.geo import KM_PER_DEGREE
from kerbline.plans.definitions import with_shared_ctes
from kerbline.schema import TRIP_COLUMNS, TRIP_HEADER, TRIP_SCHEMA
from kerbline.sources.tables import TABLE_SCHEMAS


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    id="t1",
    start=(-73.95, 40.78),
    end=(-73.95, 40.8),
    when="2024-01-03 08:00:00",
    seconds=600,
    **overrides,
) -> dict:
    """Build a trip record. Defaults to a valid 2.224 km trip in zone 1."""
    pickup = at(when) if isinstance(when, str) else when
    dropoff = (
        pickup + timedelta(seconds=seconds) if pickup and seconds is not None else None
    )
    values = (id, 1, pickup, dropoff, 1, *start, *end, "N", seconds)
    return {**dict(zip(TRIP_COLUMNS, values)), **overrides}


def as_line(record: dict) -> str:
    fields = (
        "" if record[column] is None else str(record[column]) for column in TRIP_COLUMNS
    )
    return ",".join(
        '"' + field.replace('"', '""') + '"' if "," in field or '"' in field else field
        for field in fields
    )


def _to_arrow_table(rows, schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows, schema: StructType | str = TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_to_table(data_dir: Path, table_name: str, rows) -> None:
    """Append a Parquet file to a table in ``data_dir``. Streaming queries read the files in append order."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), staging_path)
    os.utime(staging_path, (1_700_000_000 + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number}.parquet")


def write_csv(path: Path, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (row if isinstance(row, str) else as_line(row) for row in rows)
    path.write_text("\n".join([TRIP_HEADER, *lines]) + "\n")


def crash_before_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch is written to the sink but before it is committed to the checkpoint."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def haversine_km(start, end) -> float:
    lon1, lat1, lon2, lat2 = *start, *end
    lat_term, lon_term = (
        math.sin(math.radians(degrees) / 2) ** 2
        for degrees in (lat2 - lat1, lon2 - lon1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * lon_term
    )
    return math.degrees(2 * math.asin(math.sqrt(haversine))) * KM_PER_DEGREE


def capture_explain(result: DataFrame, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


def _to_sortable(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(map(_to_sortable, row))


def rows_of(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def select(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference the shared CTEs from the SQL definitions."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(result: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as a self-contained DuckDB query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    types = [_SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} instead of {expected.columns} {types}"
    assert_same_rows(result, expected.fetchall())
