"""Common batch and streaming readers for the lake's raw responses and bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from hazelake.feeds import AIR, WEATHER, Feed
from hazelake.operators.parsing import parse_valid_rows
from hazelake.sources.lake import Lake, read_input
from hazelake.sources.schemas import BRONZE, RESPONSES


def read_responses(lake: Lake, feed: Feed) -> DataFrame:
    """Read a feed's raw responses from the landing zone."""
    return lake.input(RESPONSES[feed]).read()


def read_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all bronze rows of a feed as ingested."""
    return read_input(spark, data_dir, BRONZE[feed])


def read_valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and parse the rows of a feed that have a valid timestamp. Duplicates are kept."""
    return parse_valid_rows(feed, read_bronze(spark, data_dir, feed))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly readings that have a valid timestamp."""
    return read_valid(spark, data_dir, AIR)


def read_aqi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly readings that have a valid timestamp and a non-null AQI."""
    return read_readings(spark, data_dir).filter(isnotnull("aqi"))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily weather rows that have a valid date."""
    return read_valid(spark, data_dir, WEATHER)


def stream_readings(lake: Lake) -> DataFrame:
    """Return a streaming DataFrame of the hourly readings that have a valid timestamp."""
    return parse_valid_rows(AIR, lake.input(BRONZE[AIR]).stream())
