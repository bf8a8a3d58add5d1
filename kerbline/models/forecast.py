"""Forecast pickups per zone and hour.

A forecast is the expected daily total times the share of daily demand in that zone and hour. Totals are the
day-of-week median scaled by the recent trend. Shares are pooled over working days or over weekends, then adjusted
per day of week according to its trip count. Medians and outlier detection keep past holidays, storms and events
from skewing the forecast. All history is used, with recent and fully reported days weighted most. The trips are
scanned once; every later step works on hourly counts, whose size is bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analytics.demand import expand_hourly_slots, hourly_zone_counts
from kerbline.functions.clock import SATURDAY, SUNDAY, is_weekend
from kerbline.storage.workspace import store

_TREND_DAYS = 21
# A day this long before the forecast start gets half weight.
_HALF_LIFE_DAYS = 84
# A day below this fraction of the typical daily volume is partially reported or the result of bad timestamps.
_COMPLETE_DAY_THRESHOLD = 0.25
# The trip count at which a slot's day-of-week estimate has the same weight as the pooled estimate.
_PRIOR_TRIPS = 500

_PEER_GROUP_KEYS = ("pickup_zone", "hour", "weekend")


def _with_weekday(slots: DataFrame) -> DataFrame:
    return slots.withColumns(
        {"weekday": F.dayofweek("pickup_date"), "weekend": is_weekend("pickup_date")}
    )


def _weighted_median(column: Column | str) -> Column:
    return F.percentile(column, 0.5, F.col("weight"))


def _with_weights(slots: DataFrame, start: date) -> DataFrame:
    """Add an integer ``weight`` to each slot, based on the recency and completeness of its day."""
    # Exclude each day's busiest slot so that a heavily duplicated record cannot inflate the daily volume.
    daily_volumes = slots.groupBy("pickup_date").agg(
        F.expr("sum(trips) - max(trips) + 1 AS volume")
    )
    daily_volumes = store(
        daily_volumes,
        "demand-days",
        typical=F.expr("coalesce(percentile(volume, 0.5, volume), 1)"),
    )
    completeness = F.least(
        F.lit(1),
        F.col("volume") / (_COMPLETE_DAY_THRESHOLD * daily_volumes.measured["typical"]),
    )
    age = F.datediff(F.lit(start), "pickup_date") / _HALF_LIFE_DAYS
    weights = daily_volumes.for_join().select(
        "pickup_date", F.ceil(1e9 * completeness**2 / (1 + age**2)).alias("weight")
    )
    return slots.join(weights, "pickup_date")


def _replace_outliers(slots: DataFrame) -> DataFrame:
    """Replace extreme spikes with the median so they do not distort the means used for surge detection."""
    median = _weighted_median("trips").over(Window.partitionBy(*_PEER_GROUP_KEYS))
    is_spike = F.col("trips") > 2 * median + 4 * F.sqrt(median + 1)
    return slots.withColumn("trips", F.when(is_spike, median).otherwise(F.col("trips")))


def _forecast_daily_totals(history: DataFrame, start: date) -> DataFrame:
    """Forecast total trips per day of week: its weighted median, scaled by the recent ratio of actuals to medians."""
    daily_totals = history.select(
        "pickup_date", "weekday", "day_trips", "weight"
    ).distinct()
    baselines = daily_totals.withColumn(
        "usual", _weighted_median("day_trips").over(Window.partitionBy("weekday"))
    )
    recent_days = baselines.filter(
        F.col("pickup_date") >= start - timedelta(days=_TREND_DAYS)
    )
    complete_days = recent_days.filter(
        F.col("day_trips") >= _COMPLETE_DAY_THRESHOLD * F.col("usual")
    )
    trend = complete_days.agg(
        F.coalesce(_weighted_median(F.try_divide("day_trips", "usual")), F.lit(1))
    ).scalar()
    weekdays = baselines.groupBy("weekday", "usual").agg(
        F.sum("weight").alias("evidence")
    )
    return weekdays.select(
        "weekday", "evidence", (F.col("usual") * trend).alias("total")
    )


def _estimate_demand_shares(history: DataFrame) -> DataFrame:
    """Estimate the share of daily trips for each day of week, zone and hour."""
    peer_window = Window.partitionBy(*_PEER_GROUP_KEYS)
    pooled_share = F.try_divide(
        *(
            F.expr(f"sum(double(weight) * {name})").over(peer_window)
            for name in ("trips", "day_trips")
        )
    )
    # A slot is an inlier if it deviates by at most half its expected count plus four Poisson standard deviations.
    is_inlier = "abs(trips - pooled * day_trips) <= pooled * day_trips / 2 + 4 * sqrt(pooled * day_trips + 1)"
    weekday_lift = (
        f"(sum(trips) + {_PRIOR_TRIPS}) / (sum(pooled * day_trips) + {_PRIOR_TRIPS})"
    )
    return (
        history.withColumn("pooled", pooled_share)
        .withColumn("day_trips", F.expr(f"if({is_inlier}, day_trips, NULL)"))
        .withColumn("trips", F.expr("if(day_trips IS NULL, NULL, trips)"))
        .withColumn("pooled", pooled_share)
        .groupBy(*_PEER_GROUP_KEYS, "weekday")
        .agg(F.expr(f"max(pooled) * coalesce({weekday_lift}, 1) AS share"))
    )


def _fill_missing_weekdays(estimates: DataFrame) -> DataFrame:
    """Return a ``forecast`` per ``weekday``, zone and hour from the most similar days with enough history.

    The fallback order is the same day of week, then the same day type (working day or weekend), then all days.
    """
    slot_keys = ("pickup_zone", "hour")
    has_enough_history = F.col("evidence") >= 0.01 * F.max("evidence").over(
        Window.partitionBy(*slot_keys)
    )
    is_same_day_type = F.col("weekend") == F.col("wanted").isin(SATURDAY, SUNDAY)
    fallbacks = (F.col("weekday") == F.col("wanted"), is_same_day_type, F.lit(True))
    return (
        estimates.withColumn(
            "expected", F.when(has_enough_history, F.col("total") * F.col("share"))
        )
        .withColumn("wanted", F.expr("explode(sequence(1, 7))"))
        .groupBy(*slot_keys, "wanted")
        .agg(
            F.coalesce(
                *(
                    F.avg(F.when(condition, F.col("expected")))
                    for condition in fallbacks
                )
            ).alias("forecast")
        )
        .withColumnRenamed("wanted", "weekday")
    )


def zone_demand_forecast(
    trips: DataFrame, start: date, horizon_days: int = 7
) -> DataFrame:
    """Return a ``forecast`` per zone and hour for ``horizon_days`` from ``start``, based on all earlier pickups.

    The ``trips`` column is the actual number of prepared trips in that hour, or 0 where there are none (yet). One day
    of history is enough for a forecast; with no history, the forecast is 0.
    """
    end = start + timedelta(days=horizon_days)
    slots = store(
        hourly_zone_counts(trips.filter(f"pickup_datetime < TIMESTAMP_NTZ '{end}'")),
        "hourly-demand",
    ).frame
    history = _replace_outliers(
        _with_weekday(_with_weights(slots.filter(F.col("pickup_date") < start), start))
    )
    history = history.withColumn(
        "day_trips", F.sum("trips").over(Window.partitionBy("pickup_date"))
    )
    forecasts = _fill_missing_weekdays(
        _estimate_demand_shares(history).join(
            _forecast_daily_totals(history, start), "weekday"
        )
    )
    dates = trips.sparkSession.range(0, horizon_days, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int"))
    )
    return (
        _with_weekday(expand_hourly_slots(dates.toDF("pickup_date")))
        .join(forecasts, ["pickup_zone", "hour", "weekday"], "left")
        .join(
            slots.select("pickup_zone", "hour_start", "trips"),
            ["pickup_zone", "hour_start"],
            "left",
        )
        .select("pickup_zone", "hour_start", "trips", "forecast")
        .fillna(0, ["trips", "forecast"])
    )
