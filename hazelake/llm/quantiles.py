"""Mergeable quantile sketches of non-negative values, stored as plain DataFrame rows.

A sketch is a histogram with logarithmically spaced buckets (Masson et al., "DDSketch", 2019).
Merging sums the bucket counts, so the result is independent of row order and partitioning, and
persisted sketches can be merged incrementally with sketches of new data.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, lit, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count values per group and ``bucket``. Zeros go in the null bucket; nulls are ignored."""
    bucket = ceil(F.log(value) / log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(value.isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's ``count`` and array of ``quantiles``, accurate to ``RELATIVE_ERROR``.

    Each window partition holds one sketch, with about 230 buckets per order of magnitude.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    estimates = (F.min(when(col("reached") >= p, bucket_value)) for p in probabilities)
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), array(*estimates).alias("quantiles"))
    )
