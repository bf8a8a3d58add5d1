"""Test feed health metrics against hand-computed results."""

from datetime import timedelta

from kerbline.analytics import feed_health
from kerbline.sources.tables import TABLE_SCHEMAS
from tests.support import as_line, at, frame, rows_of, make_trip

DROPOFF_TIME = at("2024-01-03 08:10:00")


def make_feed_df(spark, arrivals):
    rows = [
        (offset, arrival_time, as_line(record))
        for offset, (arrival_time, record) in enumerate(arrivals)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["trip_feed"]).repartition(3)


def test_arrival_delay_percentiles(spark):
    on_time = [(DROPOFF_TIME + timedelta(seconds=n), make_trip()) for n in range(1, 21)]
    store_and_forward = [
        (DROPOFF_TIME + timedelta(hours=n), make_trip(store_and_fwd_flag=" y"))
        for n in (1, 2, 3)
    ]
    null_dropoff = [(DROPOFF_TIME, make_trip(dropoff_datetime=None))]
    delays = feed_health.arrival_delay_percentiles(
        make_feed_df(spark, on_time + store_and_forward + null_dropoff)
    )
    assert rows_of(delays) == [
        (1, False, 20, 10, 18, 20),
        (1, True, 3, 7200, 10800, 10800),
    ]


def test_finds_feed_gaps(spark):
    times = [
        "2023-12-31 20:00",
        "2023-12-31 22:00",
        "2024-01-01 01:00",
        "2024-01-01 01:30",
        "2024-01-01 03:30:01",
    ]
    gaps = feed_health.find_feed_gaps(
        make_feed_df(spark, [(at(time), make_trip()) for time in times])
    )
    assert rows_of(gaps) == [
        (at(times[1]), at(times[2]), 10800),
        (at(times[3]), at(times[4]), 7201),
    ]


def test_counts_corrections_per_column(spark):
    versions = [
        make_trip("a", vendor_id=None),
        make_trip("a"),
        make_trip("b"),
        make_trip("b", vendor_id=None, passenger_count=2),
    ]
    reverted = [make_trip("c"), make_trip("c", passenger_count=5), make_trip("c")]
    malformed = [make_trip("d"), make_trip("d", vendor_id="V2")]
    feed_df = make_feed_df(
        spark, [(DROPOFF_TIME, record) for record in versions + reverted + malformed]
    )
    corrections = feed_health.count_corrections(feed_df)
    assert rows_of(corrections) == [
        ("passenger_count", 1, 0, 0),
        ("vendor_id", 2, 1, 1),
    ]
