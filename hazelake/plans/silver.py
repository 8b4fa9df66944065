"""Silver layer: parse both feeds, then join and enrich them into the environment table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from hazelake.feeds import AIR, FEEDS, WEATHER, Feed
from hazelake.operators.enrichment import enrich
from hazelake.operators.parsing import parse_bronze, parse_valid_rows
from hazelake.operators.weather_join import join_with_weather_bundled
from hazelake.session import run_concurrently
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import (
    BRONZE,
    LOCATION_KEY_DDL,
    SILVER,
    SILVER_ENVIRONMENT,
)
from hazelake.sources.tables import TableSpec
from hazelake.streaming.join import JoinOptions, append_paired
from hazelake.streaming.runner import append_stream

# Readings that a repair job matched to late weather while they were still in streaming join state.
PAIRED_EARLY = TableSpec(
    "paired_early", f"{LOCATION_KEY_DDL}, timestamp timestamp", layer="silver"
)


def read_typed_stream(lake: Lake, feed: Feed, strict: bool = False) -> DataFrame:
    """Stream and parse a feed's bronze rows. Strict mode reads all new data in one micro-batch."""
    return parse_bronze(
        feed, lake.input(BRONZE[feed]).stream(in_portions=not strict), strict
    )


def type_feed(lake: Lake, feed: Feed, strict: bool = False) -> StreamingQuery:
    """Parse and append a feed's new bronze rows to silver. Invalid timestamps become null.

    If ``strict``, an invalid timestamp fails the run without writing any rows. Rerun in non-strict
    mode to resume.
    """
    return append_stream(lake, read_typed_stream(lake, feed, strict), SILVER[feed])


def join_environment(
    lake: Lake, options: JoinOptions = JoinOptions()
) -> StreamingQuery:
    """Join new silver readings to silver weather, then enrich and append the result."""

    def deduplicate_and_enrich(joined: DataFrame) -> DataFrame:
        repaired = lake.table(PAIRED_EARLY).read()
        is_duplicate = [
            *(joined[name] == repaired[name] for name in repaired.columns),
            isnull("date"),
        ]
        return enrich(joined.join(repaired, is_duplicate, "left_anti"))

    return append_paired(lake, SILVER_ENVIRONMENT, options, deduplicate_and_enrich)


def build_silver(
    lake: Lake, options: JoinOptions = JoinOptions(), strict: bool = False
) -> None:
    """Incrementally update all three silver tables from bronze."""
    run_concurrently(
        lake.spark, [partial(type_feed, lake, feed, strict) for feed in FEEDS]
    )
    join_environment(lake, options)


def join_bronze_history(
    lake: Lake, extra_columns: Sequence[str] = (), predicate: Column | bool = True
) -> DataFrame:
    """Batch join all bronze readings to weather, including rows the stream drops or still buffers.

    ``predicate`` filters only the readings, which are always joined to the full weather history.
    """
    readings, weather = (
        parse_valid_rows(feed, lake.input(BRONZE[feed]).read())
        for feed in (AIR, WEATHER)
    )
    return join_with_weather_bundled(
        readings.filter(lit(predicate)), weather, carry=extra_columns
    )


def _build_silver_feed_table(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    lake = Lake.trial(spark, data_dir)
    type_feed(lake, feed)
    return lake.table(SILVER[feed]).read()


def silver_air_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze readings into a silver table with a parsed event timestamp."""
    return _build_silver_feed_table(spark, data_dir, AIR)


def silver_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze weather into silver with a date, calendar fields and a midnight timestamp."""
    return _build_silver_feed_table(spark, data_dir, WEATHER)


def silver_environment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both feeds as watermarked streams and add the risk score and health categories."""
    lake = Lake.trial(spark, data_dir)
    build_silver(lake)
    return lake.table(SILVER_ENVIRONMENT).read()
