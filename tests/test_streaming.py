"""Check that streaming results are independent of batch boundaries, arrival order, restarts and retries."""

import math
import random
from pathlib import Path

import pytest

from kerbline.operators.parsing import parse_lines
from kerbline.plans import streams
from kerbline.plans.catalog import named_queries
from kerbline.sources import file_streams
from kerbline.sources.feed import stream_folder_lines, stream_socket_lines
from kerbline.sources.tables import stream_table
from kerbline.storage import versioned
from kerbline.streaming import counts, trips
from kerbline.streaming.live_demand import live_demand
from kerbline.streaming.spells import pickup_spells
from kerbline.streaming.upserts import upsert_trips
from tests.support import (
    add_to_table,
    as_line,
    assert_same_rows,
    at,
    crash_before_last_commit,
    frame,
    rows_of,
    make_trip,
)

STREAMS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
}
MERGING_STREAMS = [
    "stream_lookup_live_demand",
    "stream_max_count",
    "stream_pickup_spells",
    "stream_sliding_zone_demand",
    "stream_upsert_trips",
    "stream_vendor_hour_windows",
    "stream_vendor_peak_hour",
    "stream_zone_means",
]


def append_to_feed(
    data_dir: Path, *records: dict, received="2024-01-03 12:00:00", first_id=0
) -> None:
    add_to_table(
        data_dir,
        "trip_feed",
        [(n, at(received), as_line(r)) for n, r in enumerate(records, first_id)],
    )


def read_feed_stream(spark, data_dir):
    return stream_table(spark, str(data_dir), "trip_feed")


def test_counts_double_when_feed_is_replayed(spark, tmp_path):
    input_dir, snapshots = tmp_path / "inbox", []
    input_dir.mkdir()
    for run_index in range(2):
        (input_dir / f"lap-{run_index}.txt").write_text(
            f"{as_line(make_trip())}\r\n{as_line(make_trip('in' + chr(13) + 'side'))}\n\n"
        )
        snapshots.append(
            counts.running_counts(
                stream_folder_lines(spark, str(input_dir)), str(tmp_path / "counts")
            ).run()
        )
    assert [*map(rows_of, snapshots)] == [[(None, 1), (8, 2)], [(None, 2), (8, 4)]]


def test_backlog_is_fully_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_streams, "BYTES_PER_BATCH", 100)
    for _ in range(3):
        append_to_feed(tmp_path, make_trip())
    assert counts.running_counts(
        read_feed_stream(spark, tmp_path), str(tmp_path / "counts")
    ).run().collect() == [(8, 3)]
    assert len(list(tmp_path.glob("counts/_checkpoint/commits/[0-9]*"))) == 3


def test_running_job_publishes_after_every_batch(spark, tmp_path, capsys):
    append_to_feed(tmp_path, make_trip())
    job = counts.running_counts(
        read_feed_stream(spark, tmp_path), str(tmp_path / "counts"), show=True
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().collect() == [(8, 1)]
        append_to_feed(tmp_path, make_trip(), make_trip())
        query.processAllAvailable()
        assert job.read().collect() == [(8, 3)]
    finally:
        query.stop()
    stdout = capsys.readouterr().out.replace(" ", "")
    assert stdout.index("|8|1|") < stdout.index("Batch1") < stdout.index("|8|3|")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_records_are_deduplicated_across_restarts(spark, tmp_path):
    for records in (
        [make_trip("a"), make_trip("a")],
        [make_trip("a"), make_trip("a", seconds=5)],
        [make_trip("a", seconds=5), make_trip("a")],
    ):
        append_to_feed(tmp_path, *records)
        deduplicated = trips.distinct_trips(
            read_feed_stream(spark, tmp_path), str(tmp_path / "distinct")
        ).run()
    assert rows_of(deduplicated.select("id", "trip_duration")) == [("a", 5), ("a", 600)]


def test_deduplication_prunes_date_partitions_and_uses_no_state_store(spark, tmp_path):
    output_dir = tmp_path / "distinct"
    append_to_feed(
        tmp_path,
        make_trip("a"),
        make_trip("b", when="2024-02-01 08:00:00"),
        make_trip("c", when=None),
    )
    trips.distinct_trips(read_feed_stream(spark, tmp_path), str(output_dir)).run()
    (january_file,) = output_dir.glob("date=2024-01-03/*/*.parquet")
    original_bytes = january_file.read_bytes()
    january_file.write_text("deliberately unreadable, for the test")
    append_to_feed(
        tmp_path,
        make_trip("b", when="2024-02-01 08:00:00"),
        make_trip("c", when=None),
        make_trip("d", when=None),
    )
    job = trips.distinct_trips(read_feed_stream(spark, tmp_path), str(output_dir))
    job.run()
    january_file.write_bytes(original_bytes)
    assert sorted(row.id for row in job.read().collect()) == ["a", "b", "c", "d"]
    assert not (output_dir / "_checkpoint" / "state").exists()


def test_late_line_refreshes_only_lookups_for_its_zone_and_hour(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACTION_SHARE", math.inf)

    def run_live_demand():
        lookups = stream_table(spark, str(tmp_path), "point_lookups")
        return live_demand(
            read_feed_stream(spark, tmp_path), str(tmp_path / "live"), lookups
        ).run()

    times = [
        at(f"2024-01-{day:02} {hour:02}:10") for day in (3, 4, 20) for hour in range(24)
    ]
    lookup_rows = [
        (time, longitude, 40.78, None)
        for time in times
        for longitude in (-73.95, -74.1)
    ]
    add_to_table(
        tmp_path,
        "point_lookups",
        [(lookup_id, *lookup) for lookup_id, lookup in enumerate(lookup_rows)],
    )
    append_to_feed(tmp_path)
    run_live_demand()
    existing_paths = set(tmp_path.glob("live/answers/data/*"))
    append_to_feed(tmp_path, make_trip(), received="2024-01-03 23:30:00")
    add_to_table(
        tmp_path, "point_lookups", [(999, at("2024-03-01 12:00"), -73.95, 40.78, None)]
    )
    assert run_live_demand().filter("trips > 0").collect() == [(48, 1, 1)]
    new_outputs = (
        spark.read.parquet(str(path))
        for path in set(tmp_path.glob("live/answers/data/*")) - existing_paths
    )
    (changes,) = (df for df in new_outputs if versioned.VERSION in df.columns)
    assert sorted(row.lookup_id for row in changes.collect()) == [46, 48, 999]


def test_logged_counts_match_console_output(spark, tmp_path, capsys):
    for records in ([make_trip()], [make_trip(), make_trip(when=None)]):
        append_to_feed(tmp_path, *records)
        log = counts.logged_counts(
            read_feed_stream(spark, tmp_path), str(tmp_path / "log")
        ).run()
    assert rows_of(log) == [(0, 8, 1), (1, None, 1), (1, 8, 2)]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        stdout.index("|8|1|")
        < stdout.index("Batch1")
        < stdout.index("|NULL|1|")
        < stdout.index("|8|2|")
    )


def test_job_config_does_not_modify_caller_session(spark, tmp_path, monkeypatch):
    append_to_feed(tmp_path, make_trip())
    monkeypatch.setattr(spark.conf, "set", None)
    counts.running_counts(
        read_feed_stream(spark, tmp_path), str(tmp_path / "counts")
    ).run()
    assert len(list(tmp_path.glob("counts/_checkpoint/state/0/[0-9]*"))) == 2


def test_every_line_is_either_parsed_or_quarantined(spark, tmp_path, awkward_data):
    for _ in range(2):
        quarantined_lines = trips.quarantine_lines(
            read_feed_stream(spark, awkward_data), str(tmp_path)
        ).run()
        crash_before_last_commit(tmp_path)
    valid_lines = spark.read.parquet(str(awkward_data / "trip_feed.parquet")).join(
        quarantined_lines, "line_id", "left_anti"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "trips")).drop("batch"),
        parse_lines(valid_lines),
    )


def test_upsert_does_not_overwrite_newer_record_with_older(
    spark, tmp_path, compaction_share
):
    other_trips = [make_trip(f"other{n}", seconds=n) for n in range(5000)]
    initial_trips = frame(
        spark,
        [make_trip("old"), make_trip("old", seconds=1), make_trip(None), *other_trips],
    )

    def run_batch(seconds, received, first_id):
        append_to_feed(
            tmp_path,
            make_trip("old", seconds=seconds),
            make_trip("new", seconds=seconds),
            received=received,
            first_id=first_id,
        )
        snapshot = upsert_trips(
            read_feed_stream(spark, tmp_path), str(tmp_path / "table"), initial_trips
        ).run()
        return rows_of(
            snapshot.filter("id IS NULL OR id NOT LIKE 'other%'").select(
                "id", "trip_duration", "status"
            )
        )

    def make_expected_rows(seconds):
        return [
            (None, 600, "kept"),
            ("new", seconds, "inserted"),
            ("old", seconds, "updated"),
        ]

    assert run_batch(20, "2024-01-05", 10) == make_expected_rows(20)
    assert run_batch(10, "2024-01-04", 90) == make_expected_rows(20)
    assert run_batch(30, "2024-01-05", 20) == make_expected_rows(30)


def test_late_trip_merges_two_pickup_sessions(spark, tmp_path, compaction_share):
    def run_batch(*pickup_times):
        append_to_feed(
            tmp_path, *(make_trip(when=f"2024-01-03 {time}") for time in pickup_times)
        )
        sessions = pickup_spells(
            read_feed_stream(spark, tmp_path), str(tmp_path / "spells")
        ).run()
        return [
            (str(start.time()), str(end.time()), count)
            for *_, start, end, count in rows_of(sessions)
        ]

    assert len(run_batch("08:00:00", "08:30:00", "08:45:01")) == 3
    assert run_batch("08:15:00", "08:00:00") == [
        ("08:00:00", "08:30:00", 4),
        ("08:45:01", "08:45:01", 1),
    ]
    assert run_batch("07:50:00") == [
        ("07:50:00", "08:30:00", 5),
        ("08:45:01", "08:45:01", 1),
    ]


def test_socket_source_is_compatible_with_count_lines(spark):
    # The query is never started, so no socket connection is opened.
    hourly_counts = counts.count_lines(
        stream_socket_lines(spark, "localhost", 9999), ["hour"]
    )
    assert hourly_counts.isStreaming and hourly_counts.columns == ["hour", "trips"]


def test_missing_data_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_stream(spark, tmp_path / "nowhere")
