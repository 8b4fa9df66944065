"""Deduplicate an append-only log by selecting one version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, trunc

from hazelake.feeds import AIR, LOCATION, Feed
from hazelake.functions import clock
from hazelake.operators.bundles import gathered

LOCATION_DAY = (*LOCATION, "date")

MONTH_START = "month_start"
LOCATION_MONTH = (*LOCATION, MONTH_START)

# Date comes first so that each range partition covers only a few days.
DAY_LOCATION = ("date", *LOCATION)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by ``order_cols`` descending with nulls last.

    Only ``keys`` and ``order_cols`` are returned, so the result does not depend on input order.
    Spark also applies the rank limit before the shuffle, so each task emits at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_cols))
    ranked = df.select(*keys, *order_cols, row_number().over(window).alias("_rank"))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def latest_versions(
    feed: Feed,
    df: DataFrame,
    loaded_at_col: str = "ingested_at",
    by_month: bool = False,
) -> DataFrame:
    """Return the most recently loaded row for each location and time in a parsed feed.

    Ties on load time are broken by the greatest measures. Versions are not merged: nulls in the
    selected row are kept even if an older row has a value.
    If ``by_month``, adds ``MONTH_START`` and repartitions by ``LOCATION_MONTH`` using ``gathered``.
    """
    keys = [*LOCATION, feed.time_column]
    order_cols = [loaded_at_col, *feed.measures]
    if by_month:
        month = trunc(clock.to_utc_date("timestamp"), "month").alias(MONTH_START)
        df = gathered(df.select(*keys, month, *order_cols), LOCATION_MONTH, narrow=True)
        keys.append(MONTH_START)
    return max_row_per_key(df, keys, order_cols)


def partition_by_location_day(
    df: DataFrame,
    value_cols: Sequence[str],
    by_range: bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Repartition parsed ``timestamp`` and ``value_cols`` by ``LOCATION_DAY`` using ``gathered``."""
    day = clock.to_utc_date("timestamp").alias("date")
    keys = DAY_LOCATION if by_range else LOCATION_DAY
    return gathered(
        df.select(*LOCATION, day, "timestamp", *value_cols), keys, by_range, narrow
    )


def latest_readings(
    readings: DataFrame,
    loaded_at_col: str = "ingested_at",
    by_range: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Return the ``latest_versions`` of readings with ``date``, partitioned by location and day.

    If ``by_range``, each task covers few days, so it writes few files to a date-partitioned table.
    If ``by_month``, rows are partitioned by location and ``MONTH_START`` instead.
    """
    if by_month:
        latest = latest_versions(AIR, readings, loaded_at_col, by_month)
        return latest.withColumn("date", clock.to_utc_date("timestamp"))
    order_cols = [loaded_at_col, *AIR.measures]
    partitioned = partition_by_location_day(readings, order_cols, by_range, narrow=True)
    return max_row_per_key(partitioned, [*LOCATION_DAY, "timestamp"], order_cols)
