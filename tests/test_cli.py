import re
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from kerbline import cli
from tests.support import add_to_table, as_line, at, make_trip, write_csv


@pytest.fixture
def kerbline(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns stdout with spaces removed."""
    write_csv(
        tmp_path / "files" / "a.csv", [make_trip("a"), make_trip("b", start=(0.0, 0.0))]
    )
    add_to_table(tmp_path / "data", "taxi_trips", [make_trip("a"), make_trip("b")])
    add_to_table(
        tmp_path / "data",
        "trip_feed",
        [(1, at("2024-01-03 09:00:00"), as_line(make_trip("a")))],
    )

    def run(*args: str) -> str:
        cli.run(
            spark,
            cli.parse_arguments([arg.replace("@", f"{tmp_path}/") for arg in args]),
        )
        return capsys.readouterr().out.replace(" ", "")

    return run


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "report @files @out --questions 5 --point -73.9 40.8 --hour 8",
            "|5|zone_hour_count|1|1.0|",
        ),
        (
            "report @files @out --questions 4 --box -80 1 -1 50",
            "|4|trips_by_hour|1|2.0|",
        ),
        ("report @files @out --questions 1 --show", "|3|1|1|"),
        ("ingest @files @out --schema", "pickup_date:date"),
        ("peek @files", "trip_duration:integer"),
        ("validate @files @out", "|pickup_outside|1|"),
        ("summarise @files @out --delivery week1", "|2024-01-03|1|1|600.0|2.0|"),
        ("word-count @files @out", "|08:00:00,2024-01-03|2|"),
        ("replay @files @out", "|b|1|2024-01-0308:00:00|"),
        ("stream by-hour @out --folder @files", "|8|2|"),
        ("stream upsert @out --data @data", "|updated|"),
        ("query @data trips_by_hour --output @out", "|8|2|"),
    ],
)
def test_command_prints_its_result(kerbline, command, printed):
    assert printed in kerbline(*command.split())


def test_report_filters_ingested_table_by_date_range(kerbline):
    kerbline("ingest", "@files", "@table")
    assert "|1|1.0|" in kerbline(*"report @table @all --questions 4 --loaded".split())
    assert "|0|0.0|" in kerbline(
        *"report @table @later --questions 4 --dates 2024-01-04 2024-01-31".split()
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("validate @nowhere @out", "does not exist"),
        ("validate @files @data", "already exists"),
        ("validate @files @out --box 1 0 0 1", "longitudes must rise"),
    ],
)
def test_invalid_input_exits_with_error_message(kerbline, command, message):
    with pytest.raises(SystemExit, match=message):
        kerbline(*command.split())


def test_sql_command_registers_views_and_functions(kerbline):
    assert "|2|2.0|" in kerbline(
        "sql",
        "@data",
        "SELECT count(*), avg(whole_km(distance_km)) FROM prepared_trips",
    )


def test_watch_stops_after_processing_available_data(spark, kerbline):
    kerbline("watch", "--folder", "@files", "--by", "hour", "vendor_id")
    assert not spark.streams.active


def test_watch_prints_complete_counts_per_trigger_unless_row_limit_is_set(tmp_path):
    hourly_lines = [
        as_line(make_trip(when=at("2024-01-01") + timedelta(hours=hour)))
        for hour in range(150)
    ]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(hourly_lines))
    watch_args = [
        "watch",
        "--folder",
        str(tmp_path),
        "--files-per-batch",
        "1",
        "--by",
        "day_of_year",
        "hour",
    ]
    watch_args += [
        "--conf",
        "spark.master=local[2]",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    # The console sink prints from the JVM, so capturing its output requires a subprocess.
    script = f"from kerbline.cli import main; main({watch_args}); main({watch_args} + ['--rows', '2'])"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(cli.__file__).parents[1], timeout=300
    )
    tables = [
        re.findall(rb"\|(\d+) *\|(\d+) *\|(\d+) *\|", table)
        for table in stdout.split(b"Batch:")[1:]
    ]
    assert [[tuple(map(int, row)) for row in table] for table in tables] == [
        [(1 + hour // 24, hour % 24, count) for hour in range(n_rows)]
        for n_rows in (150, 2)
        for count in (1, 2)
    ]


def test_list_does_not_require_spark_session(capsys):
    cli.main(["list"])
    assert "trips_by_day_zone" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "stream upsert out --folder in",
        "watch --socket nowhere",
        "query data nothing",
        "ingest a b --conf x",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        cli.parse_arguments(command.split())
