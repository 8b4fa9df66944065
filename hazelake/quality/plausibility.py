"""Plausibility checks on well-formed rows: impossible values and unlisted locations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collate,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from hazelake.feeds import AIR, LOCATION, WEATHER
from hazelake.operators.parsing import union_feeds
from hazelake.sources.bronze import read_bronze, read_valid
from hazelake.sources.lake import read_input
from hazelake.sources.schemas import LOCATIONS

# Named SQL predicates that flag impossible values in each feed. PM2.5 is a subset of PM10.
IMPLAUSIBLE_CONDITIONS = {
    AIR: {
        **{f"negative_{measure}": f"{measure} < 0" for measure in AIR.measures},
        "pm25_above_pm10": "pm25 > pm10",
    },
    WEATHER: {
        "min_above_max_temp": "min_temp_c > max_temp_c",
        "negative_wind": "wind_speed_kmph < 0",
        "negative_precipitation": "precipitation_mm < 0",
    },
}


def count_violations(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the parsed rows matching each SQL condition per location, with their date range."""
    violations = array(
        *(when(expr(condition), name) for name, condition in conditions.items())
    )
    return (
        df.filter(" OR ".join(f"({condition})" for condition in conditions.values()))
        .select(*LOCATION, "date", explode(violations).alias("fault"))
        .filter(isnotnull("fault"))
        .groupBy(*LOCATION, "fault")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _normalize_name(column: str) -> Column:
    """Build a join key that ignores case, Unicode normalization form and surrounding spaces."""
    return collate(trim(column), "UNICODE_CI").alias(f"loose_{column}")


def classify_unlisted_locations(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Classify bronze locations that are missing from ``locations`` and suggest a likely match.

    The cause is ``misspelt`` if both normalized names match a listed location, ``renamed`` if only
    the state matches, and ``retired`` otherwise. Ties between matches are broken alphabetically.
    """
    normalized_names = [_normalize_name(name) for name in LOCATION]
    candidates = locations.select(*normalized_names, struct(*LOCATION).alias("entry"))
    unlisted = (
        bronze.groupBy(*LOCATION)
        .agg(count("*").alias("row_count"), F.max("ingested_at").alias("last_loaded"))
        .join(locations, list(LOCATION), "left_anti")
        .select("*", *normalized_names)
    )
    keys_by_cause = {
        "misspelt": ["loose_state", "loose_capital"],
        "renamed": ["loose_state"],
    }
    for cause, join_keys in keys_by_cause.items():
        first_candidates = candidates.groupBy(*join_keys).agg(
            F.min("entry").alias(cause)
        )
        unlisted = unlisted.join(first_candidates, join_keys, "left")

    best_match = coalesce(*keys_by_cause)
    cause = coalesce(
        *(when(isnotnull(name), name) for name in keys_by_cause), lit("retired")
    )
    return unlisted.select(
        *LOCATION,
        cause.alias("cause"),
        *(best_match[name].alias(f"listed_{name}") for name in LOCATION),
        "row_count",
        "last_loaded",
    )


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locations with impossible values, such as negative concentrations."""
    return union_feeds(
        lambda feed: count_violations(
            read_valid(spark, data_dir, feed), IMPLAUSIBLE_CONDITIONS[feed]
        )
    )


def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelt, renamed or retired bronze locations, which dashboards do not show."""
    bronze = union_feeds(
        lambda feed: read_bronze(spark, data_dir, feed).select(*LOCATION, "ingested_at")
    )
    return classify_unlisted_locations(bronze, read_input(spark, data_dir, LOCATIONS))
