"""Parse the raw time strings in bronze rows into typed columns."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from hazelake.feeds import AIR, FEEDS, WEATHER, Feed
from hazelake.functions import clock

TIME_PATTERNS = {AIR: clock.TIMESTAMP_MINUTE_PATTERN, WEATHER: clock.DATE_PATTERN}


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines a projected expression into each filter, which repeats a parse for
    every condition on its result. Wrapping the expression in a generator blocks this, while
    filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def event_time(feed: Feed) -> Column:
    """Parse a bronze row's event time (midnight for weather), returning null if it is invalid."""
    if feed is AIR:
        return clock.parse_minute(feed.time_column)
    return clock.day_start(clock.parse_day(feed.time_column))


def parse_bronze(feed: Feed, bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Add typed ``timestamp``, ``date``, ``year``, ``month`` and ``day`` columns to bronze rows.

    Rows with an invalid time are kept, with nulls in these five columns. If ``strict``, null times
    are still allowed, but any other invalid value fails the job with an error that quotes it.
    """
    parsed_time = event_time(feed)
    raw_time = col(feed.time_column)
    if strict:
        parse_error = raise_error(
            format_string(f"invalid {feed.name} time '%s'", raw_time)
        )
        parsed_time = coalesce(parsed_time, when(raw_time.isNotNull(), parse_error))
    return (
        with_column_no_pushdown(bronze, "timestamp", parsed_time)
        .withColumn("date", clock.to_utc_date("timestamp"))
        .withColumns(clock.calendar_fields("date"))
    )


def parse_valid_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Apply ``parse_bronze`` and drop rows without a valid timestamp."""
    return parse_bronze(feed, bronze).filter(isnotnull("timestamp"))


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each feed, with the feed name in a leading ``feed`` column."""
    feed_dfs = (
        build_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, feed_dfs)
