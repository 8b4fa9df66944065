"""Cleaned views of bronze: deduplication, gap interpolation and nearest-location weather fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, lit, sequence, struct, when

from hazelake.feeds import AIR, ALL_MEASURES, LOCATION, COORDINATE_COLUMNS
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns
from hazelake.functions.health import ZONE_OR_UNKNOWN
from hazelake.operators.bundles import COPIES
from hazelake.operators.nearest import nearest_sites
from hazelake.operators.series import location_window, hourly_aqi_series
from hazelake.operators.versions import (
    LOCATION_DAY,
    partition_by_location_day,
    max_row_per_key,
)
from hazelake.operators.weather_join import hourly_environment
from hazelake.sources.bronze import read_aqi_readings, read_readings, read_weather
from hazelake.sources.storage import materialize

MAX_INTERPOLATION_HOURS = 6
WEATHER_FALLBACK_RADIUS_M = 50_000


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, with ``copies`` and ``versions`` counts."""
    key_columns = [*LOCATION_DAY, "timestamp"]
    value_columns = [*AIR.measures, "ingested_at"]
    latest_columns = [f"latest.{name}" for name in value_columns]
    return (
        partition_by_location_day(readings, value_columns)
        .groupBy(*key_columns, *AIR.measures)
        .agg(F.max("ingested_at").alias("ingested_at"), F.sum(COPIES).alias("copies"))
        .groupBy(*key_columns)
        .agg(
            F.max(struct("ingested_at", *AIR.measures)).alias("latest"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(*LOCATION, "timestamp", *latest_columns, "copies", "versions")
    )


def same_day_environment(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per location and time with same-day weather, calendar fields and risk zone.

    Unlike the streaming environment table, duplicates and midnight readings cause no fan-out,
    calendar fields are never null, and a missing AQI is classified as ``Unknown`` rather than red.
    """
    return hourly_environment(readings, weather).select(
        *LOCATION,
        "timestamp",
        "date",
        *alias_columns(clock.calendar_fields("date")),
        *ALL_MEASURES,
        "has_weather",
        ZONE_OR_UNKNOWN.classify("aqi").alias("geo_risk_zone"),
    )


def interpolate_gaps(
    aqi_readings: DataFrame, max_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Linearly interpolate hourly mean AQI per location between points up to ``max_hours`` apart."""
    hours_to_next = lead("hour").over(location_window("hour")) - col("hour")
    step, span = col("step"), col("span")
    interpolated_aqi = col("aqi") + (col("next_aqi") - col("aqi")) * step / span
    return (
        hourly_aqi_series(aqi_readings, "avg")
        .withColumns(
            {
                "span": when(hours_to_next <= max_hours, hours_to_next).otherwise(1),
                "next_aqi": lead("aqi").over(location_window("hour")),
            }
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            *LOCATION,
            clock.from_epoch_hour(col("hour") + step).alias("timestamp"),
            when(step > 0, interpolated_aqi).otherwise(col("aqi")).alias("aqi"),
            (step > 0).alias("interpolated"),
        )
    )


def find_weather_fallbacks(
    readings: DataFrame, weather: DataFrame, radius_m: int = WEATHER_FALLBACK_RADIUS_M
) -> DataFrame:
    """For each location-day with readings but no weather, find the nearest location with weather."""
    day_keys = [*LOCATION, "date"]
    unmatched = (
        readings.select(*day_keys, *COORDINATE_COLUMNS)
        .distinct()
        .join(weather, day_keys, "left_anti")
    )
    missing_days = materialize(max_row_per_key(unmatched, day_keys, COORDINATE_COLUMNS))
    fallbacks = nearest_sites(missing_days, weather, ["date"], LOCATION, radius_m)
    return missing_days.join(fallbacks, ["date", *COORDINATE_COLUMNS], "left").select(
        *day_keys,
        *(col("site")[name].alias(f"donor_{name}") for name in LOCATION),
        "distance_m",
    )


def air_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to their latest version so reruns do not inflate reports."""
    return deduplicate_readings(read_readings(spark, data_dir))


def environment_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the environment table with exactly one row per location and hour."""
    return same_day_environment(
        read_readings(spark, data_dir), read_weather(spark, data_dir)
    )


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly AQI series per location with short gaps interpolated."""
    return interpolate_gaps(read_aqi_readings(spark, data_dir))


def nearest_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest fallback location within 50 km for each location-day missing weather."""
    return find_weather_fallbacks(
        read_readings(spark, data_dir), read_weather(spark, data_dir)
    )
