"""Document fingerprints: the ``k`` smallest hashes of a text's distinct word shingles.

A bottom-k sketch is a uniform sample of the shingles that is consistent across texts (Broder,
"On the resemblance and containment of documents", 1997). It is stored as a sorted array of signed
64-bit integers. With fewer than ``k`` shingles it holds them all, and estimates are exact.
Sketches must be built with the same ``k`` to be compared or merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from hazelake.llm.corpus import unique_column_name
from hazelake.llm.text import bind, shingle_hashes

SHINGLE_WORDS = 5

# Gives a standard error of at most 0.045 for Jaccard similarity, and 9% for distinct counts.
SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text.

    Text with fewer than ``width`` words has one shingle. Null text or text without words has none.
    """
    return F.slice(sort_array(array_distinct(shingle_hashes(text, width))), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    This equals the sketch of the full text if its two chunks overlap by ``width - 1`` words, where
    ``width`` is the shingle width.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column within each group, for example by book or source.

    Null keys form a group, and null sketches are treated as empty. Spark limits each group to
    ``k`` hashes per task before the window shuffle, so large groups are safe.
    """
    hash_col = unique_column_name(sketches, "hash")
    rank_col = unique_column_name(sketches, "rank")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    return (
        sketches.select(*keys, explode_outer("sketch").alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    kth_quantile = (get(hashes, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return coalesce((k - 1) / kth_quantile, size(hashes).cast("double"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""

    def jaccard(n_shared: Column, n_left: Column, n_right: Column) -> Column:
        return coalesce(try_divide(n_shared, n_left + n_right - n_shared), lit(1.0))

    return _estimate_from_common_sample(jaccard, left, right, k)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Return 1 if ``query`` is empty, and null if the reference text is so much larger that none of
    the query's hashes fall within its sketch's range.
    """

    def containment(n_shared: Column, n_query: Column, _: Column) -> Column:
        return try_divide(n_shared, n_query)

    return when(size(query) == 0, 1.0).otherwise(
        _estimate_from_common_sample(containment, query, reference, k)
    )


def _estimate_from_common_sample(
    estimator: Callable[[Column, Column, Column], Column],
    left: Column,
    right: Column,
    k: int,
) -> Column:
    """Apply ``estimator`` to the shared and per-sketch hash counts in the range both cover."""

    def apply_estimator(first: Column, second: Column) -> Column:
        threshold = least(get(first, k - 1), get(second, k - 1), lit(_MAX_HASH))
        sizes = (
            size(F.filter(hashes, lambda value: value <= threshold))
            for hashes in (first, second)
        )
        result = bind(estimator, size(array_intersect(first, second)), *sizes)
        return when(first.isNotNull() & second.isNotNull(), result)

    return bind(apply_estimator, left, right)


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    digits = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(concat_ws("", digits))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and estimated ``n_shingles`` columns without a shuffle.

    Null or blank text has an empty sketch and 0 shingles. All rows are preserved, including
    duplicates. Existing columns with either name are overwritten.
    """
    with_sketch = documents.withColumn("sketch", sketch("text", k, width))
    return with_sketch.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )
