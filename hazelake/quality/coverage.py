"""Data coverage checks: date ranges to backfill and hours with no AQI value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    lpad,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    unix_date,
    when,
)

from hazelake.feeds import LOCATION, Feed
from hazelake.functions import clock
from hazelake.operators.parsing import union_feeds
from hazelake.operators.series import location_window
from hazelake.sources.bronze import read_readings, read_valid
from hazelake.sources.lake import read_input
from hazelake.sources.schemas import LOCATIONS
from hazelake.sources.storage import materialize


def loaded_days(feed: Feed, df: DataFrame) -> DataFrame:
    """Return one row per location and date, flagged ``usable`` if any measure is non-null."""
    usable = bool_or(isnotnull(coalesce(*feed.measures)))
    return df.groupBy(*LOCATION, "date").agg(usable.alias("usable"))


def find_missing_ranges(locations: DataFrame, days: DataFrame) -> DataFrame:
    """Find the contiguous date ranges with no usable data for each feed and listed location.

    ``days`` holds the ``loaded_days`` of all feeds; its min and max dates define the expected
    range. A sentinel day is added at each end so that every gap lies between two covered days.
    """
    days = materialize(days)
    epoch_day = unix_date("date")
    sentinel_days = days.agg(array(F.min(epoch_day) - 1, F.max(epoch_day) + 1)).scalar()
    sentinels = union_feeds(
        lambda _: locations.select(*LOCATION, sentinel_days.alias("fences"))
    )
    covered = (
        days.filter("usable")
        .join(locations, list(LOCATION), "left_semi")
        .select("feed", *LOCATION, epoch_day.alias("day"))
        .unionByName(
            sentinels.select("feed", *LOCATION, explode("fences").alias("day"))
        )
    )
    next_day = lead("day").over(Window.partitionBy("feed", *LOCATION).orderBy("day"))
    return covered.select(
        "feed",
        *LOCATION,
        date_from_unix_date(col("day") + 1).alias("start_date"),
        date_from_unix_date(next_day - 1).alias("end_date"),
        (next_day - col("day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def hourly_completeness(readings: DataFrame) -> DataFrame:
    """Compute the share of expected hours with an AQI and the longest gap per location and month.

    Hours are expected from a location's first reading to its last. Each day is shuffled as one row,
    then encoded as a bit string with one character per expected hour. The daily strings are
    concatenated in date order for each month.
    """
    hour = clock.hour_of_day("timestamp")
    days = readings.groupBy(*LOCATION, "date").agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        bit_or(when(isnotnull("aqi"), clock.hour_bit("timestamp"))).alias("present"),
    )
    prev_date = lag("date").over(location_window("date"))
    next_date = lead("date").over(location_window("date"))
    has_readings = col("day") == col("date")

    def col_or_default(name: str, condition: Column, default: int) -> Column:
        return coalesce(when(has_readings & condition, col(name)), lit(default))

    start = col_or_default("first_hour", col("is_first"), 0)
    end = col_or_default("last_hour", col("is_last"), 23)
    full_day_bits = reverse(
        lpad(F.bin(col_or_default("present", lit(True), 0)), 24, "0")
    )
    daily_bit_strings = sort_array(collect_list(struct("day", "hours")))["hours"]

    expected = length("hours")
    present = length(replace("hours", lit("0")))
    return (
        days.withColumns(
            {
                "is_first": prev_date.isNull(),
                "is_last": next_date.isNull(),
                "until": coalesce(date_sub(next_date, 1), "date"),
            }
        )
        .withColumn("day", explode(sequence("date", "until")))
        .withColumn("hours", full_day_bits.substr(start + 1, end - start + 1))
        .groupBy(*LOCATION, *clock.year_and_month("day"))
        .agg(array_join(daily_bit_strings, "").alias("hours"))
        .select(
            *LOCATION,
            "year",
            "month",
            expected.alias("expected_hours"),
            present.alias("present_hours"),
            (present / expected).alias("completeness"),
            length(array_max(split("hours", "1+"))).alias("longest_gap_hours"),
        )
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill for each listed location and feed."""
    days = union_feeds(
        lambda feed: loaded_days(feed, read_valid(spark, data_dir, feed))
    )
    return find_missing_ranges(read_input(spark, data_dir, LOCATIONS), days)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report AQI completeness and the longest gap for each location and month."""
    return hourly_completeness(read_readings(spark, data_dir))
