"""Baseline AQI and smoothed AQI trend for each location."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from hazelake.feeds import LOCATION
from hazelake.functions.vectors import array_mean, array_scan, vector_literal
from hazelake.models.solver import conjugate_gradient
from hazelake.operators.series import daily_means
from hazelake.sources.bronze import read_aqi_readings
from hazelake.sources.storage import cached, materialize

LEVEL_WEIGHT = 0.25
TREND_WEIGHT = 0.1

# Solver tolerance for the day effects, relative to the norm of the daily totals.
_TOLERANCE = 1e-11


def _collect_location_histories(aqi_readings: DataFrame) -> DataFrame:
    """Return one row per location with a sorted ``days`` array, bounded in size by the date range."""
    return (
        daily_means(aqi_readings, ["aqi"])
        .groupBy(*LOCATION)
        .agg(sort_array(collect_list(struct("date", "aqi"))).alias("days"))
    )


def fit_baselines(aqi_readings: DataFrame) -> DataFrame:
    """Model daily mean AQI as a location baseline plus a day effect (two-way fixed effects).

    Uses the least-squares solution with minimum-norm day effects. Given the effects, a baseline
    is the location's mean minus the mean effect of its days. Substituting this leaves a linear
    system in the effects alone. Each solver iteration is one pass over the locations, and only
    vectors with one value per observed day move between the driver and the executors.
    """
    histories = materialize(
        _collect_location_histories(aqi_readings).withColumn(
            "raw_mean", array_mean("days.aqi")
        )
    )
    daily_stats = sorted(
        histories.select("raw_mean", inline("days"))
        .groupBy(unix_date("date"))
        .agg(count("*"), F.sum(col("aqi") - col("raw_mean")), F.sum(F.abs("aqi")))
        .collect()
    )
    days, location_counts, demeaned_totals, abs_totals = (
        np.array(daily_stats, dtype=float).reshape(-1, 4).T
    )
    # O(1) lookup from day offset to index in the effects vector; the date range bounds its size.
    first_day = int(days[0]) if len(days) else 0
    slot_lookup = vector_literal(
        np.searchsorted(days, np.arange(first_day, days.max(initial=first_day) + 1))
    )
    slots = transform(
        "days.date", lambda day: slot_lookup[unix_date(day) - first_day].cast("int")
    )
    histories = histories.withColumn("slots", slots)

    def mean_effect(effects: np.ndarray) -> Column:
        effects_literal = vector_literal(effects)
        return array_mean(transform("slots", lambda slot: effects_literal[slot]))

    with cached(histories.select("slots")) as location_slots:

        def predict_demeaned_totals(effects: np.ndarray) -> np.ndarray:
            mean_effect_totals = (
                location_slots.withColumn("effect", mean_effect(effects))
                .select(explode("slots").alias("slot"), "effect")
                .groupBy("slot")
                .sum("effect")
            )
            return location_counts * effects - [
                total for _, total in sorted(mean_effect_totals.collect())
            ]

        effects = conjugate_gradient(
            predict_demeaned_totals,
            demeaned_totals,
            _TOLERANCE * np.linalg.norm(abs_totals),
        )

    return histories.select(
        *LOCATION,
        size("days").alias("day_count"),
        "raw_mean",
        (col("raw_mean") - mean_effect(effects)).alias("baseline_aqi"),
    )


def smooth_daily_aqi(
    aqi_readings: DataFrame,
    level_weight: float = LEVEL_WEIGHT,
    trend_weight: float = TREND_WEIGHT,
) -> DataFrame:
    """Return each location's daily mean AQI with an exponentially weighted level and trend.

    Applies Holt's linear smoothing over the whole history. Missing days are skipped, not filled.
    """

    def update_state(previous: Column, day: Column) -> Column:
        level = level_weight * day.aqi + (1 - level_weight) * (
            previous.level + previous.trend
        )
        trend = (
            trend_weight * (level - previous.level)
            + (1 - trend_weight) * previous.trend
        )
        return struct(
            day.date.alias("date"),
            day.aqi.alias("avg_aqi"),
            coalesce(level, day.aqi).alias("level"),
            coalesce(trend, lit(0.0)).alias("trend"),
        )

    state_schema = "struct<date: date, avg_aqi: double, level: double, trend: double>"
    return _collect_location_histories(aqi_readings).select(
        *LOCATION, inline(array_scan("days", update_state, state_schema))
    )


def location_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AQI baselines that are comparable across locations with different date coverage."""
    return fit_baselines(read_aqi_readings(spark, data_dir))


def aqi_smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's smoothed AQI level and trend, less noisy than a 7-day rolling mean."""
    return smooth_daily_aqi(read_aqi_readings(spark, data_dir))
