"""Test the jobs that read from and write to directories."""

import os
import re
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from kerbline.functions.geo import Point
from kerbline.jobs.daily_summary import ZoneDaySummary
from kerbline.jobs.ingest import load_trip_files, loaded_per_file, read_loaded_trips
from kerbline.jobs.menu_report import write_menu_report
from kerbline.jobs.validation import validate_trips
from kerbline.operators.cleaning import prepare
from kerbline.schema import TRIP_COLUMNS
from kerbline.sources.trip_files import read_trip_files
from kerbline.streaming.trips import replay_files
from tests.awkward import MALFORMED_LINES, make_edge_case_trips
from tests.support import (
    assert_same_rows,
    crash_before_last_commit,
    capture_explain,
    frame,
    rows_of,
    make_trip,
    write_csv,
)


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "in box"
    write_csv(
        folder / "week 1+.csv",
        [make_trip("a"), make_trip("a"), make_trip("b", when=None, seconds=None)],
    )
    write_csv(
        folder / "week2.csv",
        [make_trip("c", when="2024-01-13 18:00:00", passenger_count=3)],
    )
    return folder


def test_report_writes_only_selected_query_results(spark, source, tmp_path):
    output = tmp_path / "report"
    summary = write_menu_report(
        spark, str(source), str(output), [5, 0, 3, 5, 99], Point(-73.9, 40.8), 8
    )
    assert rows_of(summary) == [
        (3, "long_group_trips", 1, 2.224),
        (5, "zone_hour_count", 1, 2.0),
        (5, "zone_hour_trips", 2, 4.448),
    ]
    assert {folder.name for folder in output.iterdir()} == {
        row.answer for row in summary.collect()
    }
    assert write_menu_report(spark, str(source), str(output), [9]).count() == 0


def test_report_does_not_overwrite_existing_output(spark, source, tmp_path):
    write_menu_report(spark, str(source), str(tmp_path), [4])
    with pytest.raises(AnalysisException, match="already exists"):
        write_menu_report(spark, str(source), str(tmp_path), [4])
    assert rows_of(spark.read.parquet(str(tmp_path / "trips_by_hour"))) == [
        (None, 1),
        (8, 2),
        (18, 1),
    ]


def test_ingest_loads_each_file_exactly_once(spark, source, tmp_path):
    target = tmp_path / "table"
    assert load_trip_files(spark, str(source), str(target)).count() == 4
    assert {
        folder.name.partition("=")[2] for folder in target.glob("pickup_date=2*")
    } == {"2024-01-03", "2024-01-13"}
    crash_before_last_commit(target)
    assert load_trip_files(spark, str(source), str(target)).count() == 4

    write_csv(source / "late.csv" / "part-1.csv", [make_trip("d", seconds=5)])
    os.utime(source / "late.csv" / "part-1.csv", (1e9, 1e9))
    for _ in range(2):
        table = load_trip_files(spark, str(source), str(target))
    assert_same_rows(table.select(*TRIP_COLUMNS), read_trip_files(spark, str(source)))
    assert rows_of(loaded_per_file(table)) == [
        ("late.csv", date(2024, 1, 3), 1, 5),
        ("week 1+.csv", None, 1, None),
        ("week 1+.csv", date(2024, 1, 3), 2, 1200),
        ("week2.csv", date(2024, 1, 13), 1, 600),
    ]


@pytest.mark.parametrize("spelling", ["file:{}", "file://{}/", "{}/../in box/."])
def test_ingest_records_same_file_names_for_equivalent_source_paths(
    spark, source, tmp_path, spelling
):
    table = load_trip_files(spark, spelling.format(source), f"file:{tmp_path}/table")
    assert {row.file_name for row in table.collect()} == {"week 1+.csv", "week2.csv"}


def test_replay_limits_files_per_batch_and_resumes_from_checkpoint(
    spark, source, tmp_path
):
    output = tmp_path / "replayed"
    replay_files(spark, str(source), str(output), files_per_batch=1).run()
    assert len(list((output / "_checkpoint" / "commits").glob("[0-9]*"))) == 2
    crash_before_last_commit(output)
    write_csv(source / "week3.csv", MALFORMED_LINES)
    assert_same_rows(
        replay_files(spark, str(source), str(output)).run(),
        read_trip_files(spark, str(source)),
    )


def test_validation_accepts_clean_rows_and_quarantines_the_rest(spark, tmp_path):
    raw_df = frame(spark, make_edge_case_trips())
    valid_df, quarantine_df = validate_trips(raw_df, str(tmp_path / "validated"))
    assert_same_rows(valid_df, prepare(raw_df).select(*TRIP_COLUMNS))
    assert_same_rows(valid_df.union(quarantine_df.drop("reason")), raw_df)


def test_summary_merge_handles_late_data_and_is_idempotent(
    spark, tmp_path, compaction_share
):
    first_batch = frame(
        spark, [make_trip(seconds=100), make_trip(when=None, seconds=None)]
    )
    late_batch = frame(
        spark,
        [
            make_trip(seconds=400, end=(-73.95, 40.781)),
            make_trip(seconds=None),
            make_trip(when="2024-01-04 00:00:00"),
        ],
    )
    assert ZoneDaySummary(spark, str(tmp_path)).merge("first", first_batch)
    summary = ZoneDaySummary(spark, str(tmp_path))
    assert summary.merge("late", late_batch)
    assert not summary.merge("late", late_batch)
    assert not summary.merge("first", first_batch)
    assert_same_rows(
        summary.read(),
        [
            (None, 1, 1, None, 2.0),
            (date(2024, 1, 3), 1, 3, 250.0, 4 / 3),
            (date(2024, 1, 4), 1, 1, 600.0, 2.0),
        ],
    )


def test_loaded_table_read_uses_partition_pruning_and_predicate_pushdown(
    spark, source, tmp_path
):
    load_trip_files(spark, str(source), str(tmp_path / "table"))
    saturday_trips = prepare(
        read_loaded_trips(
            spark, str(tmp_path / "table"), date(2024, 1, 13), date(2024, 1, 13)
        )
    )
    assert [row.id for row in saturday_trips.collect()] == ["c"]
    plan = capture_explain(saturday_trips, "formatted")
    assert re.search(r"PartitionFilters: .*2024-01-13", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(pickup_longitude", plan)


def test_ingest_splits_skewed_partition_and_coalesces_small_partition(spark, tmp_path):
    for file_index in range(8):
        skewed_trips = [make_trip(f"{file_index}-{n}", seconds=n) for n in range(3000)]
        write_csv(
            tmp_path / "files" / f"{file_index}.csv",
            [*skewed_trips, make_trip(when="2024-01-04 08:00:00")],
        )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        load_trip_files(spark, str(tmp_path / "files"), str(tmp_path / "table"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list(tmp_path.glob("table/pickup_date=2024-01-03/*.parquet"))) > 2
    assert len(list(tmp_path.glob("table/pickup_date=2024-01-04/*.parquet"))) == 1
