"""Taxi-trip analytics on Spark, in batch and as a stream."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics.menu import DAY_VENDOR_HOUR, EVENING_RUSH_HOUR
from kerbline.analytics.sql_reports import query_trips
from kerbline.functions.geo import CITY, MIDTOWN, BoundingBox, Point
from kerbline.jobs.daily_summary import ZoneDaySummary
from kerbline.jobs.ingest import load_trip_files, read_loaded_trips
from kerbline.jobs.menu_report import ALL_QUESTIONS, write_answers, write_menu_report
from kerbline.jobs.validation import validate_trips
from kerbline.jobs.word_count import write_word_counts
from kerbline.plans.catalog import named_queries
from kerbline.plans.inputs import raw_trips
from kerbline.session import build_session
from kerbline.sources.feed import stream_folder_lines, stream_socket_lines
from kerbline.sources.tables import stream_table
from kerbline.sources.trip_files import read_with_inferred_schema, read_trip_files
from kerbline.streaming import counts, trips
from kerbline.streaming.live_demand import live_demand
from kerbline.streaming.sinks import StreamJob, wait_and_stop
from kerbline.streaming.spells import pickup_spells
from kerbline.streaming.upserts import upsert_trips

_PREVIEW_ROWS = 30

# Streaming jobs that only need the raw line text.
_LINE_JOBS: dict[str, Callable[[DataFrame, str], StreamJob]] = {
    "parse": trips.parsed_trips,
    "long-group-trips": trips.long_group_trips,
    "quarantine": trips.quarantine_lines,
    "dedup": trips.distinct_trips,
    "by-hour": counts.running_counts,
    "by-hour-log": counts.logged_counts,
    "by-hour-vendor": partial(counts.running_counts, keys=("hour", "vendor_id")),
    "by-day-vendor-hour": partial(counts.running_counts, keys=DAY_VENDOR_HOUR),
    "max-count": counts.running_max_count,
    "peak-hours": counts.vendor_peak_hours,
    "zone-means": counts.zone_means,
    "sliding-demand": counts.sliding_zone_demand,
    "spells": pickup_spells,
}

# Streaming jobs that require a data folder because they need line ids and arrival times, or another table.
_TABLE_JOBS: dict[str, Callable[[DataFrame, str, str], StreamJob]] = {
    "hour-windows": lambda lines, output, _: counts.vendor_hour_windows(lines, output),
    "slow-trips": lambda lines, output, data_dir: trips.slow_trip_alerts(
        lines, output, raw_trips(lines.sparkSession, data_dir)
    ),
    "upsert": lambda lines, output, data_dir: upsert_trips(
        lines, output, raw_trips(lines.sparkSession, data_dir)
    ),
    "live-demand": lambda lines, output, data_dir: live_demand(
        lines, output, stream_table(lines.sparkSession, data_dir, "point_lookups")
    ),
}


def _preview_rows(args: argparse.Namespace) -> int:
    return _PREVIEW_ROWS if args.rows is None else args.rows


def _box(args: argparse.Namespace) -> BoundingBox:
    return BoundingBox(*args.box) if args.box else CITY


def _read_feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return stream_socket_lines(spark, host, int(port))
    if args.folder:
        return stream_folder_lines(spark, args.folder, args.files_per_batch)
    return stream_table(spark, args.data, "trip_feed", args.files_per_batch)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_args = (
        args.output,
        args.questions,
        Point(*args.point),
        args.hour,
        _box(args),
    )
    if args.loaded or args.dates:
        manifest = write_answers(
            read_loaded_trips(spark, args.source, *args.dates), *report_args
        )
    else:
        manifest = write_menu_report(spark, args.source, *report_args)
    if args.show:
        for (answer_name,) in manifest.select("answer").collect():
            print(answer_name)
            spark.read.parquet(f"{args.output}/{answer_name}").show(_preview_rows(args))
    return manifest


def _run_peek(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_with_inferred_schema(spark, args.source)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_trip_files(spark, args.source, args.output, args.files_per_batch)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    validated = validate_trips(
        read_trip_files(spark, args.source), args.output, _box(args)
    )
    return validated.quarantine.groupBy("reason").count()


def _run_summarise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    summary = ZoneDaySummary(spark, args.output, _box(args))
    if not summary.merge(args.delivery, read_trip_files(spark, args.source)):
        print(f"Delivery {args.delivery} was merged before; nothing has changed.")
    return summary.read()


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return write_word_counts(spark.read.text(args.source), args.output, "value")


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return trips.replay_files(
        spark, args.source, args.output, args.files_per_batch or 1
    ).run(args.every, args.seconds)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job in _LINE_JOBS:
        job = _LINE_JOBS[args.job](_read_feed_stream(spark, args), args.output)
    else:
        job = _TABLE_JOBS[args.job](
            _read_feed_stream(spark, args), args.output, args.data
        )
    return job.run(args.every, args.seconds)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    wait_and_stop(
        counts.print_running_counts(
            _read_feed_stream(spark, args), args.by, args.every, args.rows
        ),
        args.seconds,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return query_trips(raw_trips(spark, args.data), args.statement, _box(args))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = named_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.schema(result.schema).parquet(args.output)


def _create_parent_parser() -> argparse.ArgumentParser:
    return argparse.ArgumentParser(add_help=False)


def _build_parser() -> argparse.ArgumentParser:
    common = _create_parent_parser()
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--rows",
        type=int,
        help=f"rows to print (default: {_PREVIEW_ROWS}; watch prints all)",
    )
    common.add_argument(
        "--schema", action="store_true", help="also print the result's schema"
    )
    paths = _create_parent_parser()
    paths.add_argument("source", help="folder of input files")
    paths.add_argument("output", help="folder to write to")
    data = _create_parent_parser()
    data.add_argument("data", help="folder of Parquet tables")
    box = _create_parent_parser()
    box.add_argument(
        "--box",
        nargs=4,
        type=float,
        metavar=("WEST", "EAST", "SOUTH", "NORTH"),
        help="the city's limits",
    )
    batching = _create_parent_parser()
    batching.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at a time"
    )
    trigger = _create_parent_parser()
    trigger.add_argument(
        "--every", help='keep running with a batch per interval, such as "10 seconds"'
    )
    trigger.add_argument("--seconds", type=float, help="stop after this long")
    feed = _create_parent_parser()
    source_group = feed.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="read lines from the text files that appear in this folder"
    )
    source_group.add_argument(
        "--socket", metavar="HOST:PORT", help="read lines from a TCP sender"
    )
    source_group.add_argument(
        "--data", help="read lines from the trip_feed table of this data folder"
    )

    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[*parents, common]
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command(
        "report",
        _run_report,
        "answer the standard questions from CSV files",
        paths,
        box,
    )
    report.add_argument(
        "--questions",
        nargs="+",
        type=int,
        default=ALL_QUESTIONS,
        help="numbers from 1 to 8",
    )
    report.add_argument(
        "--point",
        nargs=2,
        type=float,
        default=MIDTOWN,
        metavar=("LON", "LAT"),
        help="for question 5",
    )
    report.add_argument(
        "--hour", type=int, default=EVENING_RUSH_HOUR, help="for question 5"
    )
    report.add_argument(
        "--show", action="store_true", help="print the start of each answer too"
    )
    report.add_argument(
        "--loaded", action="store_true", help="the source is a table that ingest wrote"
    )
    report.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        default=(),
        metavar=("FIRST", "LAST"),
        help="part of such a table",
    )
    peek = add_command(
        "peek", _run_peek, "show CSV files of unknown layout with their inferred schema"
    )
    peek.add_argument("source", help="a CSV file or a folder of them")
    add_command(
        "ingest",
        _run_ingest,
        "load new CSV files into a table laid out by pickup date",
        paths,
        batching,
    )
    add_command(
        "validate",
        _run_validate,
        "split the trips of CSV files into accepted and quarantined",
        paths,
        box,
    )
    summarise = add_command(
        "summarise",
        _run_summarise,
        "merge CSV files into the summary per day and zone",
        paths,
        box,
    )
    summarise.add_argument(
        "--delivery",
        required=True,
        help="a name for these files; each name is merged once",
    )
    add_command("word-count", _run_word_count, "count the words in text files", paths)
    add_command(
        "replay",
        _run_replay,
        "play CSV files as a stream of typed trips",
        paths,
        batching,
        trigger,
    )
    stream = add_command(
        "stream", _run_stream, "run or resume a streaming job", feed, batching, trigger
    )
    stream.add_argument("job", choices=[*_LINE_JOBS, *_TABLE_JOBS])
    stream.add_argument("output", help="folder for the result and the checkpoint")
    watch = add_command(
        "watch",
        _run_watch,
        "print running counts after every trigger",
        feed,
        batching,
        trigger,
    )
    watch.add_argument(
        "--by",
        nargs="+",
        choices=DAY_VENDOR_HOUR,
        default=["hour"],
        help="what to count by",
    )
    sql = add_command(
        "sql",
        _run_sql,
        "run SQL over the views raw_trips and prepared_trips",
        data,
        box,
    )
    sql.add_argument("statement")
    query = add_command("query", _run_query, "run a named query", data)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--output", help="also write the whole result to this new folder"
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate command-line arguments without starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "job", None) in _TABLE_JOBS and not args.data:
        parser.error(f"the job {args.job} needs --data")
    if not all("=" in setting for setting in getattr(args, "conf", [])):
        parser.error("--conf takes KEY=VALUE")
    if getattr(args, "socket", None):
        host, _, port = args.socket.rpartition(":")
        if not (host and port.isdigit()):
            parser.error("--socket takes HOST:PORT")
        # A socket source has no end offset to catch up to, so default to a processing-time trigger.
        args.every = args.every or "0 seconds"
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command and print a preview of its result."""
    try:
        result = args.run(spark, args)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"kerbline: {exc}") from exc
    if result is not None:
        if args.schema or args.command == "peek":
            result.printSchema()
        result.show(_preview_rows(args), truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    with build_session(
        f"kerbline {args.command}", dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run(spark, args)
