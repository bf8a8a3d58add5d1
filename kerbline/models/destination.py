"""Predict a trip's dropoff zone at pickup time.

The model is a table of dropoff counts with hierarchical smoothing. A prediction starts from a uniform prior and is
updated at increasingly specific levels: pickup zone, neighbourhood, block, and block by part of day. Each level is
weighted by its trip count, so a block with few trips backs off to the coarser levels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import PICKUP, ZONES, grid_cell
from kerbline.operators.joins import for_join
from kerbline.storage.workspace import store

_NEIGHBOURHOODS_PER_DEGREE = 25
_BLOCKS_PER_DEGREE = 100

_ZONE_KEYS = ("pickup_zone",)
_NEIGHBOURHOOD_KEYS = (*_ZONE_KEYS, "neighbourhood_x", "neighbourhood_y")
_BLOCK_KEYS = (*_NEIGHBOURHOOD_KEYS, "block_x", "block_y")
_BLOCK_TIME_KEYS = (*_BLOCK_KEYS, "part_of_day")

# Each level's grouping keys and prior strength: the trip count at which it has the same weight as all coarser levels.
_SMOOTHING_LEVELS = (
    (_ZONE_KEYS, 4),
    (_NEIGHBOURHOOD_KEYS, 50),
    (_BLOCK_KEYS, 50),
    (_BLOCK_TIME_KEYS, 150),
)

_COUNT_COLUMNS = tuple(f"to_{zone}" for zone in ZONES)
PROBABILITY_COLUMNS = tuple(f"p{zone}" for zone in ZONES)


def _add_context_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        *grid_cell(PICKUP, "neighbourhood", _NEIGHBOURHOODS_PER_DEGREE),
        *grid_cell(PICKUP, "block", _BLOCKS_PER_DEGREE),
        F.expr("hour div 6 AS part_of_day"),
    )


def train(trips: DataFrame) -> DataFrame:
    """Build the model from prepared trips: dropoff counts per zone for each pickup block and part of day."""
    dropoff_counts = (
        F.count_if(F.col("dropoff_zone") == zone).alias(name)
        for zone, name in zip(ZONES, _COUNT_COLUMNS)
    )
    return _add_context_features(trips).groupBy(*_BLOCK_TIME_KEYS).agg(*dropoff_counts)


def predict(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p1`` to ``p4``, the probabilities of the four dropoff zones. They are positive and sum to 1."""
    counts = store(model, "destination-model")
    total_sql = " + ".join(_COUNT_COLUMNS)
    scored = _add_context_features(trips).withColumns(
        {prob_col: F.lit(1 / len(ZONES)) for prob_col in PROBABILITY_COLUMNS}
    )
    for keys, prior_trips in _SMOOTHING_LEVELS:
        level_counts = counts.frame.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        posteriors = {
            prob_col: F.expr(
                f"coalesce(({count_col} + {prior_trips} * {prob_col}) / ({total_sql} + {prior_trips}), {prob_col})"
            )
            for prob_col, count_col in zip(PROBABILITY_COLUMNS, _COUNT_COLUMNS)
        }
        scored = (
            scored.join(for_join(level_counts, counts.size), list(keys), "left")
            .withColumns(posteriors)
            .drop(*_COUNT_COLUMNS)
        )
    return scored.select(*trips.columns, *PROBABILITY_COLUMNS)
