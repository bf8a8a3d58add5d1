"""Points, bounding boxes, great-circle distance, zones and grid cells.

The distance and zone formulas are SQL strings, so that the DataFrame API and the registered SQL functions share
one definition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# One degree of arc: 60 nautical miles of 1.1515 statute miles each, at 1.609344 km per mile.
KM_PER_DEGREE = 111.18957696

NORTH_EAST, NORTH_WEST, SOUTH_EAST, SOUTH_WEST = ZONES = (1, 2, 3, 4)

# Grid resolutions: a cell is about 500 m (a few city blocks); a spot is about 100 m (a street corner).
CELLS_PER_DEGREE = 200
SPOTS_PER_DEGREE = 1000


class Point(NamedTuple):
    """A position in degrees. Each coordinate is a number, a column name or a SQL expression."""

    longitude: float | str
    latitude: float | str

    def sql(self) -> tuple[str, str]:
        """Return the longitude and latitude as SQL operands."""
        longitude, latitude = (
            f"({c})" if isinstance(c, str) else f"double('{float(c)!r}')" for c in self
        )
        return longitude, latitude


PICKUP = Point("pickup_longitude", "pickup_latitude")
DROPOFF = Point("dropoff_longitude", "dropoff_latitude")
POSITION = Point("longitude", "latitude")


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees, with inclusive bounds."""

    min_longitude: float
    max_longitude: float
    min_latitude: float
    max_latitude: float

    def __post_init__(self) -> None:
        if not -180 <= self.min_longitude <= self.max_longitude <= 180:
            raise ValueError(f"longitudes must rise and lie within -180 to 180: {self}")
        if not -90 <= self.min_latitude <= self.max_latitude <= 90:
            raise ValueError(f"latitudes must rise and lie within -90 to 90: {self}")

    @property
    def centre(self) -> Point:
        """The midpoint of the box, where its four zones meet."""
        return Point(
            self.min_longitude + (self.max_longitude - self.min_longitude) / 2,
            self.min_latitude + (self.max_latitude - self.min_latitude) / 2,
        )

    def quadrant(self, zone_id: int) -> BoundingBox:
        """Return the bounding box of one of the four zones."""
        longitude, latitude = self.centre
        is_east = zone_id in (NORTH_EAST, SOUTH_EAST)
        is_north = zone_id in (NORTH_EAST, NORTH_WEST)
        lon_bounds = (
            (longitude, self.max_longitude)
            if is_east
            else (self.min_longitude, longitude)
        )
        lat_bounds = (
            (latitude, self.max_latitude) if is_north else (self.min_latitude, latitude)
        )
        return BoundingBox(*lon_bounds, *lat_bounds)


# The bounding box of New York City, and a reference point in Midtown.
CITY = BoundingBox(-74.255536, -73.701435, 40.542743, 40.915263)
MIDTOWN = Point(-73.9855, 40.758)


def _finite_sql(*operands: str) -> str:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return " AND ".join(f"abs({operand}) < double('inf')" for operand in operands)


def _haversine_sql(start: Point, end: Point) -> str:
    (lon1, lat1), (lon2, lat2) = start.sql(), end.sql()
    return (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )


def distance_sql(start: Point, end: Point) -> str:
    """Build the SQL expression for :func:`distance_km`.

    The haversine formula is numerically stable for short trips and returns exactly 0 for identical endpoints,
    where the law of cosines can return NaN.
    """
    km = f"degrees(2 * asin(sqrt(greatest(0D, least(1D, {_haversine_sql(start, end)}))))) * {KM_PER_DEGREE}D"
    return f"CASE WHEN {_finite_sql(*start.sql(), *end.sql())} THEN {km} END"


def zone_sql(point: Point, centre: Point) -> str:
    """Build the SQL expression for :func:`zone`."""
    (longitude, latitude), (centre_longitude, centre_latitude) = (
        point.sql(),
        centre.sql(),
    )
    is_east = f"{longitude} > {centre_longitude}"
    is_north = f"{latitude} > {centre_latitude}"
    zone_id = f"if({is_north}, if({is_east}, {NORTH_EAST}, {NORTH_WEST}), if({is_east}, {SOUTH_EAST}, {SOUTH_WEST}))"
    return f"CASE WHEN {_finite_sql(longitude, latitude)} THEN {zone_id} END"


def distance_km(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return the unrounded great-circle distance in km. Null if a coordinate is null or not finite; never NaN."""
    return F.expr(distance_sql(start, end))


def distance_metres(start: Point = PICKUP, end: Point = DROPOFF) -> Column:
    """Return the great-circle distance in whole metres, rounded half to even.

    ``rint`` is one machine instruction, whereas ``bround`` allocates a decimal object for every row.
    """
    return F.expr(f"rint({distance_sql(start, end)} * 1000)")


def haversine(start: Point, end: Point) -> Column:
    """Return the haversine term, a cheaper monotonic proxy for great-circle distance in nearest-neighbour search."""
    return F.expr(_haversine_sql(start, end))


def zone(point: Point, centre: Point = CITY.centre) -> Column:
    """Return the point's quadrant relative to ``centre``; boundary points are assigned to the west and south.

    Zones are unbounded, so distant points also get one. Null if a coordinate is null or not finite.
    """
    return F.expr(zone_sql(point, centre))


def in_bounding_box(point: Point, box: BoundingBox) -> Column:
    """Return whether the box contains the point, using range predicates that can be pushed down to Parquet."""
    longitude, latitude = point.sql()
    west, south = Point(box.min_longitude, box.min_latitude).sql()
    east, north = Point(box.max_longitude, box.max_latitude).sql()
    return F.expr(
        f"{longitude} >= {west} AND {longitude} <= {east} AND {latitude} >= {south} AND {latitude} <= {north}"
    )


def grid_cell(
    point: Point, prefix: str = "cell", per_degree: int = CELLS_PER_DEGREE
) -> list[Column]:
    """Return the grid cell containing the point, as the int columns ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        F.expr(f"int(floor({operand} * {per_degree}))").alias(f"{prefix}_{axis}")
        for operand, axis in zip(point.sql(), "xy")
    ]


ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def route_cells() -> list[Column]:
    """Return a trip's pickup and dropoff cells, as the columns named in ``ROUTE_COLUMNS``."""
    return [*grid_cell(PICKUP, "from"), *grid_cell(DROPOFF, "to")]


def cell_id(x: str, y: str) -> Column:
    """Encode a grid cell as a bigint for use as a graph node id. Ids sort by x, then by y."""
    return F.expr(f"shiftleft(bigint({x}), 32) + ({y}) + {2**31}")


def cell_from_id(node_id: str, prefix: str = "cell") -> list[Column]:
    """Decode a :func:`cell_id` value into the columns ``<prefix>_x`` and ``<prefix>_y``."""
    return [
        F.expr(f"int(shiftright({node_id}, 32))").alias(f"{prefix}_x"),
        F.expr(f"int(({node_id} & {2**32 - 1}) - {2**31})").alias(f"{prefix}_y"),
    ]
