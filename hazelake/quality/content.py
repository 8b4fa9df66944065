"""Content checks for schema drift, invalid timestamps, anomalous measures and frozen sensors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    transform,
    unix_date,
    when,
)

from hazelake.feeds import LOCATION, POLLUTANTS, Feed
from hazelake.functions import clock
from hazelake.functions.aggregates import alias_columns
from hazelake.operators.parsing import TIME_PATTERNS, union_feeds, event_time
from hazelake.operators.series import explode_hours, day_vectors
from hazelake.sources import payloads
from hazelake.sources.bronze import read_bronze, read_readings, read_responses
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import BRONZE, LOCATION_KEY_DDL
from hazelake.sources.storage import materialize
from hazelake.sources.tables import TableSpec

MIN_FROZEN_HOURS = 6

BAD_TIME_QUARANTINE = TableSpec.replaced_whole(
    "bad_time_quarantine",
    f"feed string, {LOCATION_KEY_DDL}, raw_time string, reason string, run_id bigint",
)


def profile_payload_fields(feed: Feed, responses: DataFrame) -> DataFrame:
    """Count occurrences, elements and nulls for each field in the feed's payload section.

    The row with a null ``field`` counts all responses that contain the section. Response bodies
    are reduced to counts before deduplication to avoid shuffling them.
    """

    def count_elements(entry: Column) -> Column:
        element_count = coalesce(array_size(entry.value), lit(0))
        non_null_count = coalesce(array_size(array_compact(entry.value)), lit(0))
        return struct(
            *alias_columns(
                {
                    "field": entry.key,
                    "elements": element_count,
                    "filled": non_null_count,
                }
            )
        )

    entries = map_entries(payloads.section_of(feed, "map<string, array<string>>"))
    return (
        payloads.with_document(responses)
        .select(
            "fetch_id",
            "fetched_at",
            transform(entries, count_elements).alias("members"),
        )
        .distinct()
        .select("fetched_at", inline(array_append("members", lit(None))))
        .groupBy("field")
        .agg(
            col("field").isin(payloads.TIME_ARRAY, *feed.variables).alias("expected"),
            count("*").alias("responses_with"),
            F.sum("elements").alias("elements"),
            F.sum(col("elements") - col("filled")).alias("null_elements"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


def find_invalid_times(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Return bronze rows whose time is ``missing``, ``malformed`` or ``impossible`` (out of range)."""
    raw_time = col(feed.time_column)
    reason = (
        when(raw_time.isNull(), "missing")
        .when(raw_time.rlike(TIME_PATTERNS[feed]), "impossible")
        .otherwise("malformed")
    )
    return bronze.filter(event_time(feed).isNull()).select(
        *LOCATION, raw_time.alias("raw_time"), reason.alias("reason"), "run_id"
    )


def quarantine_bad_times(lake: Lake) -> None:
    """Quarantine rows from both bronze tables whose invalid times prevent joining or reporting."""
    rejected = union_feeds(
        lambda feed: find_invalid_times(feed, lake.input(BRONZE[feed]).read())
    )
    lake.table(BAD_TIME_QUARANTINE).replace_all(rejected)


def profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute null, negative and distinct counts, range, mean and standard deviation per measure."""

    def summarize_measure(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("row_count"),
            count_if(isnull(measure)).alias("null_count"),
            count_if(col(measure) < 0).alias("negative_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            avg(measure).alias("mean_value"),
            stddev_samp(measure).alias("stddev_value"),
        )

    summaries = (
        df.agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select(posexplode("summaries").alias("index", "summary"))
        .select("index", "summary.*")
    )
    distinct_counts = (
        df.select(posexplode(array(*measures)).alias("index", "value"))
        .groupBy("index")
        .agg(count_distinct("value").alias("distinct_count"))
    )
    count_columns = ["row_count", "null_count", "negative_count", "distinct_count"]
    return (
        summaries.join(distinct_counts, "index", "left")
        .fillna({"distinct_count": 0})
        .select(
            "measure",
            *count_columns,
            "min_value",
            "max_value",
            "mean_value",
            "stddev_value",
        )
    )


def find_frozen_runs(
    readings: DataFrame, min_hours: int = MIN_FROZEN_HOURS
) -> DataFrame:
    """Find maximal runs of consecutive hours with an identical pollutant value (gaps and islands).

    Each hour is represented by its maximum value. Only hours equal to an adjacent hour are sorted
    and grouped into runs, so ``min_hours`` must be at least two.
    """
    if min_hours < 2:
        raise ValueError("a value needs at least two hours to repeat")
    unpivoted = readings.select(
        "*", posexplode(array(*POLLUTANTS)).alias("pollutant", "value")
    )
    series_window = Window.partitionBy(*LOCATION, "pollutant")
    day_window = series_window.orderBy(unix_date("date"))
    prev_day_last = F.max(element_at("hours", -1)).over(day_window.rangeBetween(-1, -1))
    next_day_first = F.max(element_at("hours", 1)).over(day_window.rangeBetween(1, 1))
    vectors = day_vectors(unpivoted, "max(value)", "pollutant").withColumn(
        "padded", concat(array(prev_day_last), "hours", array(next_day_first))
    )

    value = col("value")
    hour_of_day = col("hour_of_day")
    equals_adjacent = (value == get("padded", hour_of_day)) | (
        value == get("padded", hour_of_day + 2)
    )
    return (
        explode_hours(vectors, "value")
        .filter(equals_adjacent)
        .withColumn(
            "run",
            col("hour") - row_number().over(series_window.orderBy("value", "hour")),
        )
        .groupBy(*LOCATION, "pollutant", "value", "run")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .select(
            *LOCATION,
            get(lit(list(POLLUTANTS)), "pollutant").alias("measure"),
            clock.from_epoch_hour("first").alias("first_hour"),
            clock.from_epoch_hour("last").alias("last_hour"),
            (col("last") - col("first") + 1).cast("int").alias("hour_count"),
            "value",
        )
        .filter(col("hour_count") >= min_hours)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrays in feed payloads to detect new, missing or empty variables early."""
    lake = Lake(spark, data_dir)
    field_stats = materialize(
        union_feeds(
            lambda feed: profile_payload_fields(feed, read_responses(lake, feed))
        )
    )
    totals = field_stats.filter(isnull("field")).select(
        "feed", col("responses_with").alias("total")
    )
    return (
        field_stats.filter(isnotnull("field"))
        .join(broadcast(totals), "feed")
        .select(
            "feed",
            "field",
            "expected",
            "responses_with",
            (col("total") - col("responses_with")).alias("responses_without"),
            "elements",
            "null_elements",
            "first_seen",
        )
    )


def bad_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows with invalid times and return them with the rejection reason."""
    lake = Lake.trial(spark, data_dir)
    quarantine_bad_times(lake)
    return lake.table(BAD_TIME_QUARANTINE).read()


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure in both bronze tables as a sanity check for downstream reports."""
    return union_feeds(
        lambda feed: profile(read_bronze(spark, data_dir, feed), feed.measures)
    )


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six or more hours in which a location reports the same pollutant value."""
    return find_frozen_runs(read_readings(spark, data_dir))
