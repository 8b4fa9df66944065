"""Exceedances of health guidelines, which apply to daily exposure rather than single readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from hazelake.feeds import LOCATION, POLLUTANTS
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns
from hazelake.operators.bundles import COPIES, count_values, gathered
from hazelake.sources.bronze import read_readings

# Short-term levels from the WHO global air quality guidelines (2021), in micrograms per cubic metre.
# The ozone level applies to the daily max 8-hour mean; the others apply to the 24-hour mean.
GUIDELINE_LEVELS = {"pm25": 15, "pm10": 45, "co": 4000, "no2": 25, "so2": 40, "o3": 100}

OZONE_HOURS = 8

# Each location's readings are partitioned into time buckets of this many hours (whole days).
_LOOKBACK_HOURS = 3 * clock.HOURS_PER_DAY

# Minimum fraction of a period's hours that must have a value for its mean to be valid.
MIN_CAPTURE = 0.75

# Tolerance that keeps floating-point summation error from being counted as an exceedance.
_EPSILON = 1e-9


def daily_exposure(readings: DataFrame) -> DataFrame:
    """Compute each pollutant's guideline metric per location and ``date``; null if too few hours.

    Readings are averaged per hour first, so each hour counts once. An 8-hour window ends at an hour
    that has a reading and is assigned to that hour's day. The last hours of each time bucket
    (``span``) are replicated into the next as lookback for its first windows, so the hourly,
    rolling and daily aggregations share one shuffle.
    """
    keys, hour = [*LOCATION, "span"], col("hour")
    primary_span, last_span = (
        floor((hour + offset) / _LOOKBACK_HOURS) for offset in (0, OZONE_HOURS - 1)
    )
    with_hour = readings.select(
        *LOCATION, clock.to_epoch_hour("timestamp").alias("hour"), *POLLUTANTS
    )
    partitioned = gathered(
        with_hour.withColumn("span", explode(sequence(primary_span, last_span))), keys
    )
    ozone_window = (
        Window.partitionBy(*keys).orderBy(hour).rangeBetween(1 - OZONE_HOURS, 0)
    )
    has_enough_hours = count("o3").over(ozone_window) >= OZONE_HOURS * MIN_CAPTURE

    def aggregate_hourly(pollutant: str) -> Column:
        return try_divide(F.sum(col(pollutant) * col(COPIES)), count_values(pollutant))

    def aggregate_daily(pollutant: str) -> Column:
        agg_func = F.max if pollutant == "o3" else avg
        return when(count(pollutant) >= 24 * MIN_CAPTURE, agg_func(pollutant))

    return (
        partitioned.groupBy(*keys, hour)
        .agg(*alias_columns({name: aggregate_hourly(name) for name in POLLUTANTS}))
        .withColumn("o3", when(has_enough_hours, avg("o3").over(ozone_window)))
        .filter(col("span") == primary_span)
        .groupBy(*keys, clock.to_utc_date(clock.from_epoch_hour(hour)).alias("date"))
        .agg(*alias_columns({name: aggregate_daily(name) for name in POLLUTANTS}))
        .drop("span")
    )


def count_exceedances(
    readings: DataFrame, levels: Mapping[str, float] = GUIDELINE_LEVELS
) -> DataFrame:
    """Count days with enough data and days above the guideline per location, month and pollutant."""
    exposures = (
        struct(
            lit(name).alias("pollutant"),
            lit(float(level)).alias("guideline"),
            col(name).alias("exposure"),
        )
        for name, level in levels.items()
    )
    return (
        daily_exposure(readings)
        .select(*LOCATION, "date", inline(array(*exposures)))
        .filter(isnotnull("exposure"))
        .groupBy(*LOCATION, *clock.year_and_month("date"), "pollutant", "guideline")
        .agg(
            count("*").alias("measured_days"),
            count_if(col("exposure") > col("guideline") + _EPSILON).alias("days_above"),
            F.max("exposure").alias("worst_exposure"),
        )
    )


def guideline_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per month on which each location exceeded the WHO guideline levels."""
    return count_exceedances(read_readings(spark, data_dir))
