"""Traffic load per grid cell, estimated along the path between pickup and dropoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CELLS_PER_DEGREE
from kerbline.functions.measures import has_plausible_duration

# Filters out floating-point noise from segments that only touch a cell's boundary.
_MIN_SEGMENT_KM = 0.0001


def _clip_to_cell_sql(axis: str) -> list[str]:
    """Build SQL that clips the trip segment between ``enter`` and ``leave`` to the bounds of ``cell_<axis>``."""
    crossings = ", ".join(
        f"try_divide(cell_{axis} + {offset} - a.{axis}, b.{axis} - a.{axis})"
        for offset in (0, 1)
    )
    return [
        f"greatest(enter, least({crossings})) AS enter",
        f"least(leave, greatest({crossings})) AS leave",
    ]


def cell_traffic_load(trips: DataFrame) -> DataFrame:
    """Allocate each prepared trip's distance and duration to the cells on the straight line between its endpoints.

    Returns ``total_km``, ``through_km`` (from trips with no endpoint in the cell) and mean ``speed_kmh`` per cell.
    Trips with an implausible duration are excluded. Each trip is exploded by grid column and then by cell, so it
    produces rows only for the cells it crosses. Those rows are partially aggregated before the single shuffle.
    """
    points = ", ".join(
        f"struct({endpoint}_longitude * {CELLS_PER_DEGREE} AS x, {endpoint}_latitude * {CELLS_PER_DEGREE} AS y)"
        for endpoint in ("pickup", "dropoff")
    )
    trip_cols = ("a", "b", "distance_km", "trip_duration")
    is_endpoint_cell = " OR ".join(
        f"cell_x = floor({point}.x) AND cell_y = floor({point}.y)" for point in "ab"
    )
    y_bounds = ", ".join(
        f"int(floor(a.y + {fraction} * (b.y - a.y)))" for fraction in ("enter", "leave")
    )
    return (
        trips.filter(has_plausible_duration())
        # Sort the endpoints so that a trip and its reverse have the same rounding error.
        .selectExpr(
            f"least({points}) AS a",
            f"greatest({points}) AS b",
            *trip_cols[2:],
            "0D AS enter",
            "1D AS leave",
        )
        .withColumn(
            "cell_x", F.expr("explode(sequence(int(floor(a.x)), int(floor(b.x))))")
        )
        .selectExpr(*trip_cols, "cell_x", *_clip_to_cell_sql("x"))
        .withColumn("cell_y", F.expr(f"explode(sequence({y_bounds}))"))
        .selectExpr(*trip_cols, "cell_x", "cell_y", *_clip_to_cell_sql("y"))
        .filter("leave > enter")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.expr("sum((leave - enter) * distance_km) AS total_km"),
            F.expr(
                f"sum(if({is_endpoint_cell}, 0, (leave - enter) * distance_km)) AS through_km"
            ),
            F.expr("sum((leave - enter) * trip_duration) AS seconds"),
        )
        .filter(F.col("total_km") > _MIN_SEGMENT_KM)
        .selectExpr(
            "cell_x",
            "cell_y",
            "total_km",
            "through_km",
            "3600 * total_km / seconds AS speed_kmh",
        )
    )
