"""Star schema with unique keys: each fact joins to exactly one location row and one date row.

The keys of the streaming gold tables only identify the location, so joins between them fan out.
Dashboards that need joins should use this schema instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, weekday

from hazelake.feeds import AIR, ALL_MEASURES, LOCATION, WEATHER
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns
from hazelake.functions.keys import location_key, surrogate_key
from hazelake.operators.parsing import parse_valid_rows
from hazelake.operators.versions import latest_versions
from hazelake.operators.weather_join import hourly_environment
from hazelake.plans.locations import latest_positions
from hazelake.session import run_concurrently
from hazelake.sources.bronze import read_bronze
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import (
    BRONZE,
    CALENDAR_DDL,
    LOCATION_DDL,
    double_columns_ddl,
)
from hazelake.sources.tables import TableSpec

STAR_LOCATION = TableSpec.replaced_whole(
    "star_location", f"location_id string, {LOCATION_DDL}", key=("location_id",)
)
STAR_DATE = TableSpec.replaced_whole(
    "star_date",
    f"date_id string, timestamp timestamp, date date, {CALENDAR_DDL}, hour int, is_weekend boolean",
    key=("date_id",),
)
STAR_FACT = TableSpec.replaced_whole(
    "star_fact",
    f"fact_id string, location_id string, date_id string, {double_columns_ddl(ALL_MEASURES)}",
)

_SATURDAY = 5


class ReferentialIntegrityError(ValueError):
    """Raised when a fact's foreign key matches zero or multiple dimension rows."""


def _date_key() -> Column:
    return surrogate_key(
        clock.to_utc_date("timestamp").cast("string"),
        clock.format_timestamp("timestamp"),
    )


def date_dimension(bronze: DataFrame) -> DataFrame:
    """Return one row per valid bronze timestamp, parsing each distinct string only once."""
    return parse_valid_rows(AIR, bronze.select("timestamp").distinct()).select(
        _date_key().alias("date_id"),
        "timestamp",
        "date",
        *alias_columns(clock.calendar_fields("date")),
        clock.hour_of_day("timestamp").alias("hour"),
        (weekday("date") >= _SATURDAY).alias("is_weekend"),
    )


def build_facts(hourly_df: DataFrame) -> DataFrame:
    """Replace the natural key (location, timestamp), which must be unique, with surrogate keys."""
    return hourly_df.select(
        surrogate_key(*LOCATION, clock.format_timestamp("timestamp")).alias("fact_id"),
        location_key().alias("location_id"),
        _date_key().alias("date_id"),
        *(measure for measure in ALL_MEASURES if measure in hourly_df.columns),
    )


def check_keys(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise ``ReferentialIntegrityError`` unless each fact matches exactly one dimension row."""
    match_counts = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    violation = match_counts.fillna({"count": 0}).filter(col("count") != 1).first()
    if violation:
        raise ReferentialIntegrityError(
            f"{key} {violation[key]} matches {violation['count']} dimension rows"
        )


def build_star(lake: Lake) -> None:
    """Build the star tables from bronze, validate their keys and register them in the catalog."""
    air, weather = (lake.input(BRONZE[feed]).read() for feed in (AIR, WEATHER))
    outputs = {
        STAR_LOCATION: latest_positions(air),
        STAR_DATE: date_dimension(air),
        STAR_FACT: build_facts(
            hourly_environment(
                parse_valid_rows(AIR, air), parse_valid_rows(WEATHER, weather)
            )
        ),
    }
    writes = [partial(lake.table(spec).replace_all, df) for spec, df in outputs.items()]
    run_concurrently(lake.spark, writes)

    tables = {spec: lake.table(spec) for spec in outputs}
    checks = [
        partial(check_keys, tables[STAR_FACT].read(), tables[spec].read(), *spec.key)
        for spec in (STAR_LOCATION, STAR_DATE)
    ]
    run_concurrently(lake.spark, checks)
    for table in tables.values():
        lake.register(table)


def weekend_report(
    facts: DataFrame, locations: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compare weekday and weekend pollution per location and month.

    Facts are aggregated before joining the location dimension, so that join processes a few rows
    per location rather than every fact.
    """
    period_columns = ["year", "month", "is_weekend"]
    metrics = {
        "fact_rows": count("*"),
        "avg_aqi": avg("aqi"),
        "max_aqi": F.max("aqi"),
        "avg_pm25": avg("pm25"),
        "avg_no2": avg("no2"),
    }
    return (
        facts.join(dates, "date_id")
        .groupBy("location_id", *period_columns)
        .agg(*alias_columns(metrics))
        .join(locations, "location_id")
        .select(*LOCATION, *period_columns, *metrics)
    )


def compare_weekends(lake: Lake) -> DataFrame:
    """Compare weekdays with weekends using the star schema written by ``build_star``."""
    tables = [lake.table(spec) for spec in (STAR_FACT, STAR_LOCATION, STAR_DATE)]
    if not all(table.exists() for table in tables):
        raise FileNotFoundError("the lake has no star schema yet; run build_star first")
    return weekend_report(*(table.read() for table in tables))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema, and return its fact table."""
    lake = Lake.trial(spark, data_dir)
    build_star(lake)
    return lake.published(STAR_FACT)


def star_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekdays with weekends using a star schema derived from the latest readings."""
    air = read_bronze(spark, data_dir, AIR)
    facts = build_facts(latest_versions(AIR, parse_valid_rows(AIR, air)))
    return weekend_report(facts, latest_positions(air), date_dimension(air))
