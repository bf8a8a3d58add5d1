"""Reference implementations of the named queries in DuckDB SQL.

``sql/<query>.sql`` defines a query's expected result as simply as possible, without regard for performance, so that
an independent engine can validate the Spark job. ``sql/shared`` holds the CTEs that many of the queries share.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

# Shared CTEs in dependency order: (CTE name, SQL template, table substituted for {input}).
_SHARED_CTES = (
    ("file_fields", "line_fields", "trip_file_lines"),
    ("file_body", "lines_below_header", "file_fields"),
    ("file_trips", "typed_trips", "file_body"),
    ("file_measured", "measured_trips", "file_trips"),
    ("file_clean", "clean_trips", "file_measured"),
    ("feed_fields", "line_fields", "trip_feed"),
    ("feed_trips", "typed_trips", "feed_fields"),
    ("feed_measured", "measured_trips", "feed_trips"),
    ("feed_clean", "clean_trips", "feed_measured"),
    ("measured_trips", "measured_trips", "taxi_trips"),
    ("clean_trips", "clean_trips", "measured_trips"),
    ("lookup_distances", "lookup_distances", "clean_trips"),
)


def with_shared_ctes(statement: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs it depends on."""
    ctes: list[str] = []
    for name, template, source in reversed(_SHARED_CTES):
        if any(name in sql for sql in (statement, *ctes)):
            body = (
                (SQL_FOLDER / "shared" / f"{template}.sql")
                .read_text()
                .replace("{input}", source)
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load self-contained SQL, keyed by query name. Approximate queries and models have no SQL definition."""
    return {
        file.stem: with_shared_ctes(file.read_text())
        for file in sorted(folder.glob("*.sql"))
    }
