"""Test parsing of CSV lines and files. The malformed lines are synthetic test data."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.operators.parsing import diagnose_lines, parse_lines
from kerbline.schema import TRIP_COLUMNS, TRIP_HEADER, TRIP_SCHEMA
from kerbline.sources.trip_files import read_with_inferred_schema, read_trip_files
from tests.awkward import MALFORMED_LINES, VALID_LINE, make_edge_case_trips
from tests.support import as_line, assert_same_rows, at, frame, make_trip, write_csv

VALUE_STRATEGIES = {
    "string": st.text(st.sampled_from('ab ,"\\é😀'), min_size=1),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "timestamp_ntz": st.datetimes(datetime(1, 1, 1)).map(
        lambda time: time.replace(microsecond=0)
    ),
}
records = st.fixed_dictionaries(
    {
        f.name: st.none() | VALUE_STRATEGIES[f.dataType.simpleString()]
        for f in TRIP_SCHEMA
    }
)


def make_lines_df(spark, lines):
    return frame(spark, [(line,) for line in lines], "line string")


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(records, min_size=10, max_size=30))
def test_records_round_trip_through_csv(spark, trips):
    parsed_df = parse_lines(make_lines_df(spark, map(as_line, trips)))
    assert parsed_df.toArrow().to_pylist() == trips


def test_malformed_field_parses_as_null_without_affecting_other_fields(spark):
    line = "x,V2,2024-02-30 08:00:00,2024-03-10 02:30:00,2.7,-73.9,40.7f,no fix,,N ,99999999999,extra"
    expected = (
        "x",
        None,
        None,
        at("2024-03-10 02:30:00"),
        None,
        -73.9,
        None,
        None,
        None,
        "N ",
        None,
    )
    assert parse_lines(make_lines_df(spark, [line, ""])).collect() == [
        expected,
        (None,) * 11,
    ]


def test_returns_only_requested_columns(spark):
    parsed_df = parse_lines(
        make_lines_df(spark, [VALID_LINE]), ["trip_duration", "id"], keep=["line"]
    )
    assert parsed_df.collect() == [(VALID_LINE, 600, "sound")]


def test_diagnostics_report_first_error_and_leftmost_invalid_column(spark):
    expected_by_line = {
        VALID_LINE: (None, None),
        "," * 10: (None, None),
        "  ": ("blank", None),
        TRIP_HEADER: ("header", None),
        TRIP_HEADER.upper(): ("bad_value", "vendor_id"),
        "x,V2": ("field_count", None),
        VALID_LINE + ",": ("field_count", None),
        VALID_LINE.replace("40.78", "north").replace("600", "1.5"): (
            "bad_value",
            "pickup_latitude",
        ),
    }
    diagnostics = diagnose_lines(make_lines_df(spark, expected_by_line))
    assert {
        row.line: (row.reason, row.bad_column) for row in diagnostics.collect()
    } == expected_by_line


def test_file_reader_matches_line_parser(spark, tmp_path):
    lines = [
        *MALFORMED_LINES,
        *(
            as_line(record)
            for record in make_edge_case_trips()
            if record["id"] != "nan"
        ),
    ]
    lines += [
        "\x01\x02",
        "\t",
        "\x00,1",
        '"open,1',
        VALID_LINE.replace("sound", "in\rside"),
    ]
    lines += [VALID_LINE.replace("40.78", "7f"), VALID_LINE.replace("40.8", "40.7d")]
    write_csv(tmp_path / "week 1.csv", lines)
    write_csv(tmp_path / "header-only.csv", [])
    non_blank_lines = [line for line in lines if line.strip(" ")]
    assert_same_rows(
        read_trip_files(spark, str(tmp_path)),
        parse_lines(make_lines_df(spark, non_blank_lines)),
    )


def test_reads_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{TRIP_HEADER}\r\n{VALID_LINE}\r\n\r\n".encode())
    assert read_trip_files(spark, str(tmp_path)).collect() == [
        tuple(make_trip("sound").values())
    ]


def test_schema_inference_falls_back_to_string_on_one_malformed_value(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [make_trip(), make_trip(vendor_id="V2")])
    dtypes = dict(read_with_inferred_schema(spark, str(tmp_path)).dtypes)
    assert tuple(dtypes) == TRIP_COLUMNS
    assert (
        dtypes["vendor_id"],
        dtypes["trip_duration"],
        dtypes["pickup_latitude"],
    ) == ("string", "int", "double")
