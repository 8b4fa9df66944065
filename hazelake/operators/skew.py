"""Detect skewed keys and salt joins to spread their rows across tasks."""

from collections.abc import Mapping, Sequence
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    rand,
    sequence,
    when,
    xxhash64,
)

from hazelake.session import task_slots

# A single task processes this many rows in seconds, so smaller groups are not worth splitting.
MIN_SKEWED_ROWS = 250_000

# Salted keys hash to arbitrary partitions, so several small splits balance better than one large one.
SALTS_PER_SHARE = 4


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. A collision only causes a non-skewed group to be treated as skewed."""
    return xxhash64(*keys)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_SKEWED_ROWS
) -> dict[int, int]:
    """Map each skewed group's ``group_hash`` to its size in shares, rounded up.

    A share is the row count per task slot, or ``min_rows`` if greater. A group is skewed if it
    exceeds one share, so there are always fewer skewed groups than task slots.
    """
    total = df.count()
    rows_per_share = max(min_rows, total / task_slots(df.sparkSession))
    if total <= rows_per_share:
        return {}
    skewed_counts = (
        df.groupBy(group_hash(keys)).count().filter(col("count") > rows_per_share)
    )
    return {
        key_hash: ceil(size / rows_per_share)
        for key_hash, size in skewed_counts.collect()
    }


def salt_join_inputs(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    skewed_groups: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both inputs as an extra join key that splits skewed groups.

    ``skewed_groups`` comes from ``find_skewed_groups``. Each ``large_df`` row gets one of its
    group's salts at random, and each ``small_df`` row is replicated for all of them.
    Non-skewed groups always use salt 0.
    """
    key_hash = group_hash(keys)
    shares_by_hash = create_map(*map(lit, chain.from_iterable(skewed_groups.items())))
    num_salts = when(
        key_hash.isin(*skewed_groups), shares_by_hash[key_hash] * SALTS_PER_SHARE
    ).otherwise(1)
    return (
        # Use a fixed seed so that a retried task assigns the same salts.
        large_df.withColumn(salt_col, (rand(0) * num_salts).cast("int")),
        small_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )
