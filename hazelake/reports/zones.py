"""Reports by risk zone, for the map and its drill-downs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from hazelake.feeds import LOCATION
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns
from hazelake.functions.geo import grid_cell
from hazelake.functions.health import GEO_RISK_ZONE, ZONE_OR_UNKNOWN
from hazelake.operators.sampling import stratified_sample
from hazelake.sources.bronze import read_aqi_readings, read_readings

SAMPLE_PER_ZONE = 1000

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def rollup_zone_hours(readings: DataFrame) -> DataFrame:
    """Count the location-hours in each zone per month, with subtotals and a grand total.

    Each hour counts once, in its most severe zone. Each location and day is shuffled as one row
    that holds a bitmask of hours per zone.
    """
    zones_by_severity = [*reversed(GEO_RISK_ZONE.labels), ZONE_OR_UNKNOWN.missing]
    hour_masks = {
        zone: bit_or(when(col("zone") == zone, col("hour")).otherwise(0))
        for zone in zones_by_severity
    }
    hour_counts, counted_mask = {}, lit(0)
    for zone in zones_by_severity:
        hour_counts[zone] = bit_count(col(zone).bitwiseAND(bitwise_not(counted_mask)))
        counted_mask = counted_mask.bitwiseOR(col(zone))

    keys = ["year", "month", "capital", "state"]
    grouping_sets = {
        "location": keys,
        "capital": keys[:3],
        "month": keys[:2],
        "all": [],
    }
    level = coalesce(
        *(
            when(grouping(columns[-1]) == 0, name)
            for name, columns in grouping_sets.items()
            if columns
        ),
        lit("all"),
    )
    totals = {f"{zone.lower()}_hours": F.sum(zone) for zone in ZONE_OR_UNKNOWN.labels}
    # Grouping sets return no rows for empty input; a row of zeros guarantees a grand total.
    zero_row = readings.sparkSession.range(1).select(
        *(lit(0).alias(zone) for zone in hour_counts)
    )
    return (
        readings.withColumns(
            {
                "zone": ZONE_OR_UNKNOWN.classify("aqi"),
                "hour": clock.hour_bit("timestamp"),
            }
        )
        .groupBy(*LOCATION, "date")
        .agg(*alias_columns(hour_masks))
        .select(*LOCATION, *clock.year_and_month("date"), *alias_columns(hour_counts))
        .unionByName(zero_row, allowMissingColumns=True)
        .groupingSets(list(grouping_sets.values()), *keys)
        .agg(level.alias("level"), *alias_columns(totals))
        .filter(isnotnull("year") | (col("level") == "all"))
        .select("level", *keys, *totals)
    )


def aggregate_map_cells(aqi_readings: DataFrame) -> DataFrame:
    """Compute reading and location counts, mean and max AQI, and risk zone per day and grid cell."""
    return (
        aqi_readings.groupBy("date", *grid_cell())
        .agg(
            count("*").alias("readings"),
            count_distinct(*LOCATION).alias("location_count"),
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        .withColumn("geo_risk_zone", GEO_RISK_ZONE.classify("avg_aqi"))
    )


def zone_coverage(aqi_readings: DataFrame) -> DataFrame:
    """Estimate distinct locations and location-timestamp pairs per zone by day, month and overall.

    HyperLogLog sketches are built once per day and zone, then merged for the longer periods.
    """
    distinct_keys = {
        "approx_locations": LOCATION,
        "approx_location_hours": (*LOCATION, "timestamp"),
    }
    sketches = {
        name: hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)
        for name, columns in distinct_keys.items()
    }
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in distinct_keys
    }

    def build_period(level: str, start: Column) -> Column:
        return struct(
            lit(level).alias("level"), start.cast("date").alias("period_start")
        )

    periods = array(
        build_period("day", col("date")),
        build_period("month", trunc("date", "month")),
        build_period("all", lit(None)),
    )
    return (
        aqi_readings.groupBy(
            "date", GEO_RISK_ZONE.classify("aqi").alias("geo_risk_zone")
        )
        .agg(count("*").alias("readings"), *alias_columns(sketches))
        .select("*", inline(periods))
        .groupBy("level", "period_start", "geo_risk_zone")
        .agg(F.sum("readings").alias("readings"), *alias_columns(estimates))
    )


def sample_by_zone(
    aqi_readings: DataFrame, size: int = SAMPLE_PER_ZONE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` readings per zone, with weights that sum to the zone's row count."""
    zone = GEO_RISK_ZONE.classify("aqi").alias("geo_risk_zone")
    with_zone = aqi_readings.select(*LOCATION, "timestamp", "aqi", "pm25", zone)
    return stratified_sample(
        with_zone, "geo_risk_zone", GEO_RISK_ZONE.labels, size, seed
    )


def zone_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours per risk zone, for drill-down from the total to month, capital and state."""
    return rollup_zone_hours(read_readings(spark, data_dir))


def risk_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by day on a quarter-degree grid and assign each cell a risk zone."""
    return aggregate_map_cells(read_aqi_readings(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and location-hours per zone, unaffected by duplicate rows."""
    return zone_coverage(read_aqi_readings(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample, stratified so that rare high-risk zones are represented."""
    return sample_by_zone(read_aqi_readings(spark, data_dir))
