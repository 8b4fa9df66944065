"""Reports with one row per reading or measured value. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from hazelake.feeds import AIR, LOCATION, Feed
from hazelake.operators.enrichment import enrich
from hazelake.operators.parsing import union_feeds
from hazelake.sources.bronze import read_bronze, read_valid


def unpivot_measures(feed: Feed, df: DataFrame) -> DataFrame:
    """Unpivot a feed's parsed rows into one row per non-null measure."""
    return (
        df.withColumnRenamed("timestamp", "observed_at")
        .unpivot([*LOCATION, "observed_at"], list(feed.measures), "measure", "value")
        .filter(isnotnull("value"))
    )


def feeds_long_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds into one long-format table of measured values for all locations."""
    return union_feeds(
        lambda feed: unpivot_measures(feed, read_valid(spark, data_dir, feed))
    )


def reading_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every bronze reading, as needed after weights or thresholds change."""
    label_columns = ["risk_level", "danger_level", "recommendation", "geo_risk_zone"]
    readings = enrich(read_bronze(spark, data_dir, AIR))
    return readings.select(*LOCATION, "timestamp", "aqi", "risk_score", *label_columns)
