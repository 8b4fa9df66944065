"""Deterministic fixed-size stratified sampling based on hashes of row values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

_HASH_BUCKETS = 2**16
_MANTISSA = 2**52


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (pmod(xxhash64(*columns), lit(_MANTISSA)) + 0.5) / _MANTISSA


def stratified_sample(
    df: DataFrame, stratum_col: str, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows without replacement from each of ``strata``, or all if it has fewer.

    Adds ``weight``, the number of input rows that each sampled row represents. The same rows and
    seed produce the same sample regardless of row order or file layout.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicates share a hash but must be sampled independently: with ``n`` copies remaining, the
    next one arrives after another exponential draw divided by ``n``.
    """
    columns = df.columns
    row_hash = xxhash64(lit(seed), *columns, *map(isnull, columns))
    hashed = (
        df.filter(col(stratum_col).isin(*strata))
        .withColumn("_identity", row_hash)
        .withColumn("_bucket", pmod("_identity", lit(_HASH_BUCKETS)))
    )

    def draw_exponential(copy_index: Column) -> Column:
        return -log(hash_uniform("_identity", copy_index))

    def take_earliest(arrivals: DataFrame, time: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(stratum_col).orderBy(time, *columns)
        )
        return arrivals.withColumn("_place", rank).filter(col("_place") <= size)

    # The cutoffs are safe to broadcast: at most _HASH_BUCKETS rows per stratum.
    candidates = (
        hashed.join(
            broadcast(_bucket_cutoffs(hashed, stratum_col, size)),
            [stratum_col, "_bucket"],
        )
        .filter(draw_exponential(lit(0)) < col("_cutoff"))
        .groupBy(*columns, "_identity", "_total")
        .agg(F.count("*").alias("_copies"))
    )
    copy_index = col("_copy")
    num_copies = col("_copies")
    arrival_time = F.sum(draw_exponential(copy_index) / (num_copies - copy_index)).over(
        Window.partitionBy(*columns).orderBy(copy_index)
    )
    arrivals = (
        take_earliest(candidates, draw_exponential(lit(0)) / num_copies)
        .withColumn(
            "_copy", explode(sequence(lit(0), _cap_count(num_copies, size) - 1))
        )
        .withColumn("_finish", arrival_time)
    )
    weight = col("_total") / _cap_count(col("_total"), size)
    return take_earliest(arrivals, col("_finish")).select(
        *columns, weight.alias("weight")
    )


def _cap_count(count: Column, limit: int) -> Column:
    return least(count, lit(limit)).cast("int")


def _bucket_cutoffs(hashed: DataFrame, stratum_col: str, size: int) -> DataFrame:
    """Compute a cutoff per hash bucket; rows whose first draw exceeds it can be pruned.

    Pruning leaves only a few per cent of rows in the shuffle that counts duplicates. A bucket's
    row count is an upper bound on the copies of any row in it. The time threshold is set so that
    ``2 * size + 100`` arrivals are expected; the probability of getting too few is below 1e-20.
    """
    total = F.sum("count").over(Window.partitionBy(stratum_col))
    fraction = (2 * size + 100) / total
    threshold = when(fraction < 1, -log1p(-fraction)).otherwise(float("inf"))
    bucket_counts = hashed.groupBy(stratum_col, "_bucket").count()
    return bucket_counts.select(
        stratum_col,
        "_bucket",
        total.alias("_total"),
        (threshold * col("count")).alias("_cutoff"),
    )
