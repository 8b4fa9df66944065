"""Daily reports and the snapshot of current conditions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, unix_seconds

from hazelake.feeds import AIR, ALL_MEASURES, LOCATION, COORDINATE_COLUMNS, WEATHER
from hazelake.functions import clock, health
from hazelake.functions.aggregates import aqi_summary_aggs, avg_max_min_names
from hazelake.operators.enrichment import with_risk_score
from hazelake.operators.rolling import daily_partial_aggregates, with_rolling_stats
from hazelake.operators.versions import max_row_per_key, latest_versions
from hazelake.sources.bronze import read_aqi_readings, read_readings, read_weather
from hazelake.sources.lake import read_input
from hazelake.sources.schemas import LOCATIONS
from hazelake.sources.storage import materialize

ROLLING_DAYS = 7


def daily_advice(readings: DataFrame) -> DataFrame:
    """Return the max AQI per location and day, with its health effects and recommendation."""
    return (
        readings.groupBy(*LOCATION, "date")
        .agg(F.max("aqi").alias("max_aqi"))
        .withColumns(
            {
                "diseases": health.DISEASES.classify("max_aqi"),
                "recommendation": health.RECOMMENDATION.classify("max_aqi"),
            }
        )
    )


def summarize_days(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate readings per location and day, then full outer join that day's latest weather."""
    means = (avg(name).alias(f"avg_{name}") for name in ("pm25", "pm10", "risk_score"))
    daily = (
        with_risk_score(readings)
        .groupBy(*LOCATION, "date")
        .agg(*aqi_summary_aggs("avg_aqi"), *means)
    )
    latest_weather = latest_versions(WEATHER, weather).drop("ingested_at")
    return daily.join(latest_weather, [*LOCATION, "date"], "full").fillna(
        {"readings": 0}
    )


def rolling_calendar_report(
    readings: DataFrame,
    weather: DataFrame,
    keys: Sequence[str] = ("capital",),
    window_days: int = ROLLING_DAYS,
) -> DataFrame:
    """Compute the rolling mean, min and max of all measures over the last ``window_days`` days.

    Only days with readings are returned. The feeds are unioned rather than joined, so each row
    counts once.
    """
    air_measures = [*AIR.measures, "risk_score", "reading"]
    air_partials = daily_partial_aggregates(
        with_risk_score(readings).withColumn("reading", lit(1)), keys, air_measures
    )
    partials = air_partials.withColumn("has_readings", lit(True)).unionByName(
        daily_partial_aggregates(weather, keys, WEATHER.measures),
        allowMissingColumns=True,
    )
    return (
        with_rolling_stats(
            partials, keys, [*air_measures, *WEATHER.measures], window_days
        )
        .filter("has_readings")
        .select(
            *keys,
            "date",
            "count_reading",
            *avg_max_min_names(*ALL_MEASURES),
            "avg_risk_score",
        )
        .withColumnsRenamed(
            {"count_reading": "readings", "avg_aqi": "average_rolling_aqi"}
        )
    )


def build_current_conditions(
    locations: DataFrame, aqi_readings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each listed location's latest AQI, the weather as of then, and staleness in hours."""
    latest_aqi = max_row_per_key(
        aqi_readings, LOCATION, ["timestamp", "ingested_at", "aqi"]
    )
    snapshot = materialize(
        locations.join(latest_aqi.drop("ingested_at"), list(LOCATION), "left")
    )

    weather_as_of = (
        weather.drop("timestamp")
        .join(snapshot.select(*LOCATION, "timestamp"), list(LOCATION))
        .filter(col("date") <= clock.to_utc_date("timestamp"))
    )
    latest_weather = max_row_per_key(
        weather_as_of, LOCATION, ["date", "ingested_at", *WEATHER.measures]
    )

    epoch_seconds = unix_seconds("timestamp")
    lag_hours = (
        snapshot.agg(F.max(epoch_seconds)).scalar() - epoch_seconds
    ) / clock.SECONDS_PER_HOUR
    return snapshot.join(latest_weather, list(LOCATION), "left").select(
        *LOCATION,
        *COORDINATE_COLUMNS,
        "timestamp",
        "aqi",
        health.ZONE_OR_UNKNOWN.classify("aqi").alias("geo_risk_zone"),
        lag_hours.cast("int").alias("hours_behind"),
        col("date").alias("weather_date"),
        *WEATHER.measures,
    )


def health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health effects and public advice for each location's daily max AQI."""
    return daily_advice(read_readings(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly readings to one row per location and day, joined with that day's weather."""
    return summarize_days(read_readings(spark, data_dir), read_weather(spark, data_dir))


def rolling_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each capital's rolling statistics for all measures over seven calendar days."""
    return rolling_calendar_report(
        read_readings(spark, data_dir), read_weather(spark, data_dir)
    )


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conditions at every listed location, for display on the map."""
    return build_current_conditions(
        read_input(spark, data_dir, LOCATIONS),
        read_aqi_readings(spark, data_dir),
        read_weather(spark, data_dir),
    )
