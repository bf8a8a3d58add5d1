"""Small edge-case test tables. All rows, including the deliberately malformed lines, are synthetic."""

import math
import random
from datetime import datetime, timedelta

from kerbline.functions.geo import CITY, MIDTOWN
from kerbline.schema import TRIP_COLUMNS, TRIP_HEADER
from tests.support import as_line, at, make_trip

TAXI_RANK = (-73.992317, 40.748206)
VALID_LINE = as_line(make_trip("sound"))

MALFORMED_LINES = [
    "",
    "   ",
    TRIP_HEADER,
    "cut,1,2024-01-03 08:00:00",
    "cut-in-time,1,2024-01-03 08:0",
    "~ÿþ noise",
    VALID_LINE + ",extra",
    VALID_LINE + VALID_LINE,
    VALID_LINE + "," * 25_000,
    ",".join(f'"{field}"' for field in VALID_LINE.split(",")),
    VALID_LINE.replace("sound", '""'),
    VALID_LINE.replace("sound", "back\\slash"),
    VALID_LINE.replace("sound", "#hash"),
    VALID_LINE.replace("sound", '"' + "long," * 4000 + '"'),
    VALID_LINE.replace("sound,1", "vendor,V2"),
    VALID_LINE.replace("2024-01-03 08:00:00", "2024-02-30 08:00:00"),
    VALID_LINE.replace("2024-01-03 08:00:00", "2024-01-03"),
    VALID_LINE.replace("2024-01-03 08:10:00", "unknown"),
    VALID_LINE.replace(":00,1,", ":00,2.7,"),
    VALID_LINE.replace("40.78", "40.7.8"),
    VALID_LINE.replace("600", "99999999999"),
    "," * 10,
]


def make_edge_case_trips() -> list[dict]:
    south_west = (CITY.min_longitude, CITY.min_latitude)
    north_east = (CITY.max_longitude, CITY.max_latitude)
    return [
        make_trip(
            "corners",
            south_west,
            north_east,
            "2024-01-07 00:00:00",
            3600,
            passenger_count=6,
        ),
        make_trip("centre", CITY.centre, (-73.97, 40.74)),
        make_trip("inner-centre", CITY.quadrant(1).quadrant(4).centre, (-73.97, 40.74)),
        make_trip("just-outside", end=(-73.95, 40.915264), passenger_count=5),
        make_trip("standing", end=(-73.95, 40.78)),
        make_trip("40-centimetres", end=(-73.95, 40.7800036)),
        make_trip("60-centimetres", end=(-73.949993, 40.78)),
        make_trip(
            "almost-a-km",
            (-74.0, 40.75),
            (-74.0, 40.758991),
            "2024-01-01 18:30:00",
            900,
            passenger_count=4,
        ),
        make_trip("skipped-hour", when="2024-03-10 02:30:00"),
        make_trip("into-skipped-hour", when="2024-03-10 01:58:00", seconds=4000),
        make_trip("leap-day", when="2024-02-29 23:59:59"),
        make_trip("before-1970", when="1969-12-31 23:59:59"),
        make_trip("day-366", when="2028-12-31 12:00:00"),
        make_trip("backwards", seconds=-300, passenger_count=-1),
        make_trip("instant", seconds=0, passenger_count=0, store_and_fwd_flag=" y "),
        make_trip("all-day", seconds=86_000, passenger_count=255),
        make_trip("largest", trip_duration=2**31 - 1),
        make_trip("smallest", trip_duration=-(2**31)),
        make_trip("nan", start=(math.nan, 40.78)),
        make_trip("nan", start=(math.nan, 40.78)),
        make_trip("infinite", end=(-73.95, math.inf), passenger_count=4),
        make_trip("no-fix", (0.0, 0.0), (0.0, 0.0)),
        make_trip("swapped", (40.78, -73.95), passenger_count=4),
        make_trip("beyond-the-pole", (-73.95, 407.8)),
        *(
            make_trip(trip_id)
            for trip_id in ("twin", "TWIN", "twin ", "tw,in", 'tw"in', "twïn", "twïn")
        ),
        *(make_trip(f"no-{column}") | {column: None} for column in TRIP_COLUMNS),
        dict.fromkeys(TRIP_COLUMNS),
    ]


def make_skewed_trips(count: int, seed: int) -> list[dict]:
    """Generate trips with duplicate ids and many ties in time and location. A third start at one taxi rank."""
    rng = random.Random(seed)

    def sample_location() -> tuple[float, float]:
        return round(rng.gauss(-73.985, 0.008), 3), round(rng.gauss(40.745, 0.012), 3)

    def sample_pickup_time() -> datetime:
        day = at("2023-12-27 17:30:00") + timedelta(days=rng.choice([0, 4, 7, 70, 76]))
        return day + timedelta(minutes=5 * rng.randrange(18))

    return [
        make_trip(
            f"b{rng.randrange(count)}",
            TAXI_RANK if i % 3 == 0 else sample_location(),
            MIDTOWN if i % 4 == 0 else sample_location(),
            sample_pickup_time(),
            rng.choice([300, 599, 600, 600, 900, 1200, 9000]),
            vendor_id=rng.choice([1, 1, 2, None]),
            passenger_count=rng.randrange(5),
        )
        for i in range(count)
    ]


def tables() -> dict[str, list]:
    weekly_trips = [
        make_trip(f"w{week}", when=at("2023-09-06 18:00:00") + timedelta(weeks=week))
        for week in range(14)
    ]
    trips = [
        *make_edge_case_trips(),
        *weekly_trips,
        *make_skewed_trips(400, 1),
        *[make_trip("stuck", TAXI_RANK)] * 40,
    ]
    lines = [
        *map(
            as_line,
            make_edge_case_trips()
            + trips[50:120]
            + make_skewed_trips(200, 2)
            + trips[-20:],
        ),
        *MALFORMED_LINES,
    ]
    # NaN and infinity have no standard CSV representation, so engines may parse them differently.
    lines = [line for line in lines if ",nan," not in line and ",inf," not in line]
    start = at("2024-03-10 00:00:00")
    files = {
        "a.csv": lines[:150],
        "b ü+%.csv": lines[100:],
        "empty.csv": [],
        "_wide.csv": ["9999999999,1e3,,x"],
    }
    points = [
        TAXI_RANK,
        TAXI_RANK,
        MIDTOWN,
        CITY.centre,
        (-73.95, 40.7818),
        (-74.2565, 40.5425),
        (-73.95, 400.78),
        (0.0, 0.0),
    ]
    points += [
        (None, 40.75),
        (math.nan, 40.75),
        (-73.98, math.inf),
        *(tuple(t.values())[5:7] for t in trips[60:80]),
    ]
    lookups = [(point, hour) for point in points for hour in (0, 8, 18, 24, None)]
    return {
        "taxi_trips": trips,
        "trip_feed": [
            (n, start + timedelta(minutes=10 * (n * 7 % 31)), line)
            for n, line in enumerate(lines)
        ],
        "trip_file_lines": [
            (name, line_number, line)
            for name, body in files.items()
            for line_number, line in enumerate([TRIP_HEADER, *body], 3)
        ],
        "point_lookups": [
            (n, start + timedelta(minutes=20 * (n % 21)), *point, hour)
            for n, (point, hour) in enumerate(lookups)
        ],
        "area_boxes": [
            (
                1,
                "city",
                CITY.min_longitude,
                CITY.max_longitude,
                CITY.min_latitude,
                CITY.max_latitude,
            ),
            (2, None, TAXI_RANK[0], -73.97, TAXI_RANK[1], 40.77),
            (3, "line", -73.95, -73.95, 40.0, 41.0),
            (4, "everything", -1e300, 1e300, -1e300, 1e300),
            (5, "backwards", -73.9, -74.0, 40.7, 40.8),
            (6, "open", None, -73.9, 40.7, 40.8),
            (7, "endless", -math.inf, math.inf, 40.0, 41.0),
            (8, "nan", -75.0, math.nan, 40.0, 41.0),
            (9, "country", -120.0, -60.0, 25.0, 50.0),
            (10, "country again", -120.0, -60.0, 25.0, 50.0),
        ],
        "documents": [
            (1, "a b\tb\r\nA  a.\fa"),
            (2, None),
            (3, ""),
            (4, " no break tab\x0bbed "),
            (5, "a b"),
        ],
    }
