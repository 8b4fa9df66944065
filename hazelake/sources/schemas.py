"""Input, bronze, silver and gold table specs. Job-specific tables are declared with their job.

Schemas are never inferred: a run in which a measure is always null, or which loads no rows,
must write the same columns as any other.
"""

from collections.abc import Iterable
from dataclasses import replace

from hazelake.feeds import (
    AIR,
    AIR_COLUMNS,
    ALL_MEASURES,
    FEEDS,
    LOCATION,
    COORDINATE_COLUMNS,
    WEATHER,
    WEATHER_COLUMNS,
)
from hazelake.functions.aggregates import avg_max_min_names
from hazelake.sources.tables import BATCH_ID, TableSpec


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


def _statistics_ddl(avg_aqi_alias: str) -> str:
    return double_columns_ddl(
        avg_aqi_alias if name == "avg_aqi" else name
        for name in avg_max_min_names(*ALL_MEASURES)
    )


LOCATION_KEY_DDL = "state string, capital string"
LOCATION_DDL = f"{LOCATION_KEY_DDL}, latitude double, longitude double"
CALENDAR_DDL = "year int, month int, day int"

LOCATIONS = TableSpec("locations", LOCATION_DDL, key=("state",), layer="bronze")
INGEST_RUNS = TableSpec(
    "ingest_runs",
    "run_id bigint, started_at timestamp, start_date date, end_date date",
    layer="bronze",
)
BAND_RULES = TableSpec(
    "band_rules",
    "rule_id bigint, scheme string, measure string, upper_bound double, inclusive boolean, "
    "label string",
    layer="bronze",
)
RESPONSES = {
    feed: TableSpec(
        f"{feed.name}_payloads",
        f"fetch_id bigint, run_id bigint, {LOCATION_DDL}, start_date date, end_date date, "
        "fetched_at timestamp, body string",
        layer="bronze",
    )
    for feed in FEEDS
}

BRONZE = {
    feed: TableSpec(
        f"bronze_{feed.name}",
        f"{LOCATION_DDL}, {feed.time_column} string, {double_columns_ddl(feed.measures)}, "
        "run_id bigint, ingested_at timestamp",
        layer="bronze",
    )
    for feed in FEEDS
}
INPUT_TABLES = (
    LOCATIONS,
    INGEST_RUNS,
    BAND_RULES,
    *RESPONSES.values(),
    *BRONZE.values(),
)

REJECTED_DDL = (
    f"fetch_id bigint, {LOCATION_KEY_DDL}, reason string, copies bigint, body string"
)
QUARANTINE = {
    feed: TableSpec(
        f"{feed.name}_quarantine",
        f"{REJECTED_DDL}, quarantined_at timestamp",
        layer="bronze",
    )
    for feed in FEEDS
}

SILVER = {
    AIR: TableSpec.per_month(
        "silver_air_quality",
        f"{LOCATION_DDL}, timestamp timestamp, {double_columns_ddl(AIR.measures)}",
        "silver",
    ),
    WEATHER: TableSpec.per_month(
        "silver_weather",
        f"{LOCATION_DDL}, date date, {double_columns_ddl(WEATHER.measures)}, {CALENDAR_DDL}, timestamp timestamp",
        "silver",
    ),
}


def joined_table_spec(name: str, schema: str, layer: str) -> TableSpec:
    """Build a spec for joined readings, which streams append to and repairs rewrite by month.

    The stream join emits unmatched rows together, and a repair sorts them first in each file, so
    a scan for them skips nearly all pages.
    """
    spec = TableSpec.per_month(name, schema, layer)
    return replace(spec, sort_by=("date",), hidden=(f"{BATCH_ID} bigint", *spec.hidden))


JOINED_DDL = (
    f"capital string, state string, date date, {CALENDAR_DDL}, timestamp timestamp, "
    f"latitude double, longitude double, {double_columns_ddl(ALL_MEASURES)}"
)
ENRICHED_DDL = (
    f"{JOINED_DDL}, diseases string, danger_level string, risk_score double, risk_level string, "
    "recommendation string, geo_risk_zone string"
)
SILVER_ENVIRONMENT = joined_table_spec("silver_environment", ENRICHED_DDL, "silver")
GOLD_ENVIRONMENT = joined_table_spec("gold_environment", ENRICHED_DDL, "gold")

LOCATION_DIM = TableSpec(
    "location_dim",
    f"{LOCATION_DDL}, location_id string",
    key=LOCATION + COORDINATE_COLUMNS,
)
DATE_DIM = TableSpec.per_month(
    "date_dim", "date date, timestamp timestamp, date_id string", "gold"
)
FACT_ENVIRONMENT = TableSpec(
    "fact_environment",
    f"{double_columns_ddl(WEATHER_COLUMNS + AIR_COLUMNS)}, danger_level string, diseases string, "
    "fact_id string",
    partition_by=("has_weather",),
    key=("fact_id", *ALL_MEASURES),
    hidden=("has_weather boolean",),
    gathered=False,
)

# Reports are partitioned by the weather record's month, which is null for unmatched readings.
REPORT_MONTH = ("year", "month")
MONTHLY_REPORT = TableSpec(
    "environment_report",
    f"capital string, year int, month int, {_statistics_ddl('average_aqi')}, "
    "common_danger_level string, avg_risk_score double, common_risk_level string, "
    "common_recommendation string, common_geo_risk_zone string",
    REPORT_MONTH,
)
ROLLING_REPORT = TableSpec(
    "environment_report_rolling_data",
    f"capital string, {CALENDAR_DDL}, {_statistics_ddl('average_rolling_aqi')}, avg_risk_score double",
    REPORT_MONTH,
    gathered=False,
)
ALERT_REPORT = TableSpec("environment_alert", ENRICHED_DDL, REPORT_MONTH)
