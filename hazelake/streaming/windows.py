"""Streaming aggregations over air quality readings.

All of them use partial aggregation within each task, so a hot location or capital sends the state
store one row per window rather than one per reading. Tables receive totals, never increments, so
replaying a micro-batch does not double-count.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    trunc,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hazelake.feeds import LOCATION
from hazelake.functions import clock
from hazelake.functions.aggregates import aqi_summary_aggs, most_frequent
from hazelake.functions.health import GEO_RISK_ZONE
from hazelake.sources.bronze import stream_readings
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import LOCATION_KEY_DDL
from hazelake.sources.storage import cached
from hazelake.sources.tables import TableSpec
from hazelake.streaming.runner import (
    CATCH_UP_WATERMARK_DELAY,
    WATERMARK_DELAY,
    append_stream,
    for_each_batch,
    with_watermark,
)

WEEK_DAYS = 7

CLOSED_DAYS = TableSpec(
    "closed_days",
    f"{LOCATION_KEY_DDL}, date date, readings bigint, avg_aqi double, max_aqi double, min_aqi double, "
    "avg_pm25 double",
)
# Daily totals behind the sliding weekly windows, with the ID of the batch that last updated them.
CAPITAL_DAYS = TableSpec(
    "capital_days",
    "capital string, date date, readings bigint, indexed bigint, sum_aqi double, max_aqi double, "
    "min_aqi double, changed_in bigint, day_month date",
    partition_by=("day_month",),
    key=("capital", "date"),
)
SLIDING_WEEKS = TableSpec(
    "sliding_weeks",
    "capital string, window_start timestamp, window_end timestamp, readings bigint, "
    "average_rolling_aqi double, max_aqi double, min_aqi double, start_month date",
    partition_by=("start_month",),
    key=("capital", "window_start"),
)
RUNNING_MONTHS = TableSpec(
    "running_months",
    "capital string, year int, month int, readings bigint, average_aqi double, max_aqi double, "
    "min_aqi double, common_geo_risk_zone string",
    partition_by=("year", "month"),
    key=("capital", "year", "month"),
)


def close_days(lake: Lake, lateness: timedelta = WATERMARK_DELAY) -> StreamingQuery:
    """Append daily statistics per location once the watermark passes the end of the day."""
    daily_df = (
        with_watermark(stream_readings(lake), lateness)
        .groupBy(*LOCATION, window("timestamp", "1 day"))
        .agg(*aqi_summary_aggs("avg_aqi"), avg("pm25").alias("avg_pm25"))
        .withColumn("date", clock.to_utc_date("window.start"))
    )
    return append_stream(lake, daily_df, CLOSED_DAYS)


def slide_weeks(
    lake: Lake, lateness: timedelta = CATCH_UP_WATERMARK_DELAY
) -> StreamingQuery:
    """Maintain statistics per capital over seven-day sliding windows that start every midnight.

    Readings are aggregated by day, then every window containing an updated day is recomputed from
    the stored daily totals. A late reading therefore counts in all seven of its windows or in none.
    """
    daily_df = (
        with_watermark(stream_readings(lake), lateness)
        .groupBy("capital", window("timestamp", "1 day"))
        .agg(
            count("*").alias("readings"),
            count("aqi").alias("indexed"),
            F.sum("aqi").alias("sum_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.min("aqi").alias("min_aqi"),
        )
        .withColumn("date", clock.to_utc_date("window.start"))
        .withColumn("day_month", trunc("date", "month"))
        .drop("window")
    )
    daily_table = lake.table(CAPITAL_DAYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("changed_in", lit(batch_id).cast("long"))
        ) as updates_df:
            months = updates_df.agg(collect_set("day_month")).first()[0]
            if not months:
                return
            daily_table.upsert(updates_df)
        partition_filter = reduce(
            or_, (add_months("day_month", offset).isin(months) for offset in (-1, 0, 1))
        )
        lake.table(SLIDING_WEEKS).upsert(
            _changed_weeks(daily_table.read().filter(partition_filter), batch_id)
        )

    return for_each_batch(lake, daily_df, CAPITAL_DAYS, upsert_batch)


def _changed_weeks(daily_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the ``SLIDING_WEEKS`` rows for windows containing a day updated by the given batch."""
    window_starts = array(*(date_sub("date", offset) for offset in range(WEEK_DAYS)))
    return (
        daily_df.withColumn("start", explode(window_starts))
        .groupBy("capital", "start")
        .agg(
            F.sum("readings").alias("readings"),
            try_divide(F.sum("sum_aqi"), F.sum("indexed")).alias("average_rolling_aqi"),
            F.max("max_aqi").alias("max_aqi"),
            F.min("min_aqi").alias("min_aqi"),
            bool_or(col("changed_in") == batch_id).alias("has_changed"),
        )
        .filter("has_changed")
        .withColumns(
            {
                "window_start": clock.day_start("start"),
                "window_end": clock.day_start(date_add("start", WEEK_DAYS)),
                "start_month": trunc("start", "month"),
            }
        )
        .select(SLIDING_WEEKS.columns)
    )


def run_months(lake: Lake) -> StreamingQuery:
    """Maintain monthly statistics per capital, including the current month to date.

    There is no watermark, so late readings are never dropped. State holds one row per output row.
    """
    monthly_df = (
        stream_readings(lake)
        .withColumn("zone", GEO_RISK_ZONE.classify("aqi"))
        .groupBy("capital", "year", "month")
        .agg(
            *aqi_summary_aggs("average_aqi"),
            most_frequent("zone", GEO_RISK_ZONE.labels).alias("common_geo_risk_zone"),
        )
    )
    table = lake.table(RUNNING_MONTHS)
    return for_each_batch(
        lake, monthly_df, RUNNING_MONTHS, lambda batch_df, _: table.upsert(batch_df)
    )


def stream_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollution statistics per location for the days finalised by the watermark."""
    lake = Lake.trial(spark, data_dir)
    close_days(lake)
    return lake.table(CLOSED_DAYS).read()


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sliding-window stream and return rolling seven-day statistics per capital."""
    lake = Lake.trial(spark, data_dir)
    slide_weeks(lake)
    return lake.table(SLIDING_WEEKS).read().drop("start_month")


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly stream and return each capital's statistics and most frequent risk zone."""
    lake = Lake.trial(spark, data_dir)
    run_months(lake)
    return lake.table(RUNNING_MONTHS).read()
