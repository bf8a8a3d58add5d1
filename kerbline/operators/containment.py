"""Spatial join of trips to the bounding boxes that contain them, using a grid index to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_salted
from kerbline.storage.workspace import store

BOUNDS = ("min_longitude", "max_longitude", "min_latitude", "max_latitude")

# A box is indexed on the finest grid on which it is at most _CELLS_ACROSS cells wide. Sizes are in degrees.
_CELL_SIZES = (1 / 64, 1 / 4, 4.0, 32.0)
_CELLS_ACROSS = 32
# Coordinates beyond this limit are clamped to the outermost cells, which keeps every box within the coarsest grid.
_MAX_COORDINATE = _CELL_SIZES[-1] * _CELLS_ACROSS / 2
_TRIPS_PER_SALT_BUCKET = 512


def _cell_index(coordinate: str) -> Column:
    return F.expr(
        f"floor(greatest(-{_MAX_COORDINATE}D, least({_MAX_COORDINATE}D, {coordinate})) / _cell_size)"
    )


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    is_finite = " AND ".join(f"abs({bound}) < double('inf')" for bound in BOUNDS)
    extent = F.expr(
        "greatest(max_longitude - min_longitude, max_latitude - min_latitude)"
    )
    candidate_sizes = [
        F.when(extent <= size * _CELLS_ACROSS, size) for size in _CELL_SIZES[:-1]
    ]
    return (
        boxes.filter(
            f"{is_finite} AND min_longitude <= max_longitude AND min_latitude <= max_latitude"
        )
        .withColumn("_cell_size", F.coalesce(*candidate_sizes, F.lit(_CELL_SIZES[-1])))
        .withColumn(
            "_x",
            F.explode(
                F.sequence(_cell_index("min_longitude"), _cell_index("max_longitude"))
            ),
        )
        .withColumn(
            "_y",
            F.explode(
                F.sequence(_cell_index("min_latitude"), _cell_index("max_latitude"))
            ),
        )
    )


def join_containing_boxes(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each trip to every box (the ``BOUNDS`` columns, inclusive) that contains both its pickup and dropoff.

    A trip is joined on its pickup cell in each grid that is in use, so it is tested only against nearby boxes.
    Boxes with a null, infinite or reversed bound match no trips.
    """
    box_cells = store(
        _explode_to_cells(boxes), "box-cells", sizes=F.collect_set("_cell_size")
    )
    sizes_in_use = F.lit(sorted(box_cells.measured["sizes"])).cast("array<double>")
    trip_cells = trips.withColumn("_cell_size", F.explode(sizes_in_use)).withColumns(
        {"_x": _cell_index("pickup_longitude"), "_y": _cell_index("pickup_latitude")}
    )
    contains_trip = " AND ".join(
        f"{endpoint}_{axis} BETWEEN min_{axis} AND max_{axis}"
        for endpoint in ("pickup", "dropoff")
        for axis in ("longitude", "latitude")
    )
    join_keys = ["_cell_size", "_x", "_y"]
    if box_cells.size.fits_broadcast:
        candidates = trip_cells.join(F.broadcast(box_cells.frame), join_keys)
    else:
        candidates = join_salted(
            trip_cells,
            box_cells.frame,
            join_keys,
            trips.columns,
            _TRIPS_PER_SALT_BUCKET,
        )
    return candidates.filter(contains_trip).drop(*join_keys)
