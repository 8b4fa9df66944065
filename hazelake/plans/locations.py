"""Location dimensions: current coordinates (SCD Type 1) and coordinate history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from hazelake.feeds import AIR, LOCATION, COORDINATE_COLUMNS
from hazelake.functions.keys import location_key
from hazelake.operators.versions import max_row_per_key
from hazelake.sources.bronze import read_bronze, read_readings
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import BRONZE, LOCATIONS, LOCATION_DDL
from hazelake.sources.tables import TableSpec

CURRENT_LOCATIONS = TableSpec.replaced_whole(
    "location_current", f"location_id string, {LOCATION_DDL}, action string"
)
LOCATION_HISTORY = TableSpec.replaced_whole(
    "location_history",
    f"location_id string, version int, {LOCATION_DDL}, valid_from timestamp, valid_to timestamp, "
    "is_current boolean",
)


def latest_positions(bronze: DataFrame) -> DataFrame:
    """Return each location with its surrogate key and most recently ingested coordinates."""
    positions = bronze.groupBy(*LOCATION, *COORDINATE_COLUMNS).agg(
        F.max("ingested_at").alias("last_loaded")
    )
    latest = max_row_per_key(positions, LOCATION, ["last_loaded", *COORDINATE_COLUMNS])
    return latest.select(
        location_key().alias("location_id"), *LOCATION, *COORDINATE_COLUMNS
    )


def merge_locations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge both sets of locations, preferring incoming coordinates and labeling each change."""

    def pack_coordinates(df: DataFrame, name: str) -> DataFrame:
        return df.select(*LOCATION, struct(*COORDINATE_COLUMNS).alias(name))

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_coordinates(existing, "old")
        .join(pack_coordinates(incoming, "new"), list(LOCATION), "full")
        .withColumn("kept", coalesce(new, old))
        .select(
            location_key().alias("location_id"),
            *LOCATION,
            "kept.*",
            action.alias("action"),
        )
    )


def position_versions(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each location's coordinates, effective from ingestion time.

    Returning to earlier coordinates creates a new version. Rows are first deduplicated per location
    and load, so window partition size depends on the number of loads rather than input rows.
    """
    positions = bronze.select(*LOCATION, "ingested_at", *COORDINATE_COLUMNS).distinct()
    loads = max_row_per_key(positions, [*LOCATION, "ingested_at"], COORDINATE_COLUMNS)
    window = Window.partitionBy(*LOCATION).orderBy("ingested_at")
    position = struct(*COORDINATE_COLUMNS)
    return (
        loads.withColumn("moved", ~position.eqNullSafe(lag(position).over(window)))
        .filter("moved")
        .select(
            location_key().alias("location_id"),
            row_number().over(window).alias("version"),
            *LOCATION,
            *COORDINATE_COLUMNS,
            col("ingested_at").alias("valid_from"),
            lead("ingested_at").over(window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def summarize_versions(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate AQI by the location version in effect when each reading was ingested.

    The as-of join uses a union and a window to avoid fan-out: version start rows are sorted with
    the per-load aggregates, and the latest version is forward-filled onto each load.
    """
    load_stats = readings.groupBy(
        *LOCATION, col("ingested_at").alias("valid_from")
    ).agg(
        count("*").alias("readings"),
        count("aqi").alias("indexed"),
        F.sum("aqi").alias("sum_aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    version_starts = history.select(
        *LOCATION, "valid_from", struct("version", *COORDINATE_COLUMNS).alias("stay")
    )
    window = Window.partitionBy(*LOCATION).orderBy("valid_from")
    return (
        load_stats.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("stay", F.max("stay").over(window))
        .filter(isnotnull("readings"))
        .groupBy(
            *LOCATION, *(f"stay.{name}" for name in ("version", *COORDINATE_COLUMNS))
        )
        .agg(
            F.sum("readings").alias("readings"),
            try_divide(F.sum("sum_aqi"), F.sum("indexed")).alias("avg_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )


def merge_location_list(lake: Lake) -> None:
    """Merge the current location list into the dimension, first seeding it from bronze if empty."""
    dimension = lake.table(CURRENT_LOCATIONS)
    if dimension.read().isEmpty():
        initial_locations = latest_positions(lake.input(BRONZE[AIR]).read())
        dimension.replace_all(initial_locations.withColumn("action", lit("inserted")))
    dimension.replace_all(
        merge_locations(dimension.read(), lake.input(LOCATIONS).read())
    )


def build_location_history(lake: Lake) -> None:
    """Write the SCD Type 2 dimension. Each reading matches exactly one row by ingestion time."""
    lake.table(LOCATION_HISTORY).replace_all(
        position_versions(lake.input(BRONZE[AIR]).read())
    )


def location_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listed locations into the dimension and mark unlisted ones as retired."""
    lake = Lake.trial(spark, data_dir)
    merge_location_list(lake)
    return lake.table(CURRENT_LOCATIONS).read()


def location_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of each location's coordinates."""
    lake = Lake.trial(spark, data_dir)
    build_location_history(lake)
    return lake.table(LOCATION_HISTORY).read()


def location_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report AQI per location version to distinguish relocations from air quality changes."""
    history = position_versions(read_bronze(spark, data_dir, AIR))
    return summarize_versions(read_readings(spark, data_dir), history)
