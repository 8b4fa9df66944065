"""Near-duplicate document detection using SimHash and the pigeonring principle.

The 64 bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs
in at most ``l * d / m`` bits (Qin and Xiao, "Pigeonring", 2018). With ``m = 2 * d + 1``, the first
two segments of that chain must match, so they serve as the bucket key. The thresholds of the longer
chains then prune candidate pairs before the full Hamming distance check, with no false negatives.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, count
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from hazelake.llm.corpus import (
    broadcast_if_small,
    read_documents,
    unique_column_name,
    configure_arrow_batch_size,
)
from hazelake.llm.text import ascii_lower, sanitise_text, shingle_hashes
from hazelake.operators.components import connected_components
from hazelake.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets above this size are split into smaller ones instead of being compared pairwise.
BUCKET_LIMIT = 1024

_BITS = 64


def compute_simhashes(
    documents: DataFrame, key: Column, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and the SimHash ``fingerprint`` of its text as a signed integer.

    A bit is set if it is set in more than half of the word shingle hashes of the ASCII-lowercased
    text. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))

    configure_arrow_batch_size(documents.sparkSession)
    hashes = shingle_hashes(ascii_lower(sanitise_text("text")), width)
    hashed = documents.select(key.alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        fingerprint_batches, hashed.schema[:1].add("fingerprint", "long")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    sizes = hashes.value_lengths().to_numpy()
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    row_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    result = np.empty((len(sizes), 8), np.uint8)
    for byte_index in range(8):
        histogram = np.bincount(
            row_offsets + hash_bytes[:, byte_index], minlength=len(sizes) * 256
        )
        votes = histogram.reshape(-1, 256) @ byte_to_bits
        result[:, byte_index] = np.packbits(2 * votes > sizes[:, None])
    return pa.array(result.view(np.int64).ravel())


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low`` < ``high`` within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. Fingerprints in an oversized bucket differ only outside
    the bucket key, so the remaining bits form a new ring that rebuckets them under a longer key.
    Splitting stops once no bucket is oversized or too few bits remain to form a ring.
    """
    n_segments = 2 * max_distance + 1
    has_free_bits = bit_count(bitwise_not("key_bits")) >= n_segments
    needs_split = (col("count") > bucket_limit) & has_free_bits

    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("equal_bits")
    )
    rings, pair_dfs = [0], []
    while rings:
        chains = _mask_chains_by_ring(rings, n_segments)[
            col("equal_bits").cast("string")
        ]
        keyed = pending.select("fingerprint", inline(chains))
        keyed = keyed.withColumn("key", col("fingerprint").bitwiseAND(col("key_bits")))
        bucket_sizes = keyed.groupBy("chain", "key").count().filter(col("count") > 1)
        bucketed = materialize(keyed.join(bucket_sizes, ["chain", "key"]))
        pair_dfs.append(
            _find_pairs_in_buckets(
                bucketed.filter(~needs_split), max_distance, n_segments
            )
        )
        pending = bucketed.filter(needs_split).select(
            "fingerprint", col("key_bits").alias("equal_bits")
        )
        # Safe to collect: pass n has at most n_segments ** n distinct masks, whatever the data.
        rings = pending.agg(collect_set("equal_bits")).first()[0]
    return reduce(DataFrame.union, pair_dfs)


def _iter_mask_chains(equal_bits: int, n_segments: int) -> Iterator[list[int]]:
    """Yield cumulative segment masks for each rotation of the ring of bits not in ``equal_bits``."""
    free_bits = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in range(_BITS)]
    free_bits = [bit for bit in free_bits if not bit & equal_bits]
    ring = [sum(free_bits[index::n_segments]) for index in range(n_segments)]
    for start in range(n_segments):
        yield list(accumulate(ring[start:] + ring[:start], or_))


def _mask_chains_by_ring(rings: Sequence[int], n_segments: int) -> Column:
    """Build a constant map from each ring's ``equal_bits``, as a string, to its numbered chains."""
    chain_ids = count()
    chains_by_ring = {
        equal_bits: [
            {
                "chain": next(chain_ids),
                "key_bits": equal_bits | masks[:2][-1],
                "masks": masks,
            }
            for masks in _iter_mask_chains(equal_bits, n_segments)
        ]
        for equal_bits in rings
    }
    chain_schema = "struct<chain: int, key_bits: long, masks: array<long>>"
    return from_json(
        lit(json.dumps(chains_by_ring)), f"map<string, array<{chain_schema}>>"
    )


def _find_pairs_in_buckets(
    bucketed: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    left = bucketed.select("chain", "key", "masks", col("fingerprint").alias("low"))
    right = bucketed.select("chain", "key", col("fingerprint").alias("high"))
    differing_bits = col("low").bitwiseXOR(col("high"))

    def is_within_threshold(chain_length: int) -> Column:
        distance = bit_count(differing_bits.bitwiseAND(col("masks")[chain_length - 1]))
        return distance <= chain_length * max_distance // n_segments

    is_candidate = reduce(
        and_, map(is_within_threshold, range(3, n_segments)), col("low") < col("high")
    )
    is_near_duplicate = is_candidate & (bit_count(differing_bits) <= max_distance)
    return (
        left.join(right, ["chain", "key"])
        .filter(is_near_duplicate)
        .select("low", "high")
    )


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each ``fingerprint`` to its ``leader``, the minimum ``key`` in its connected component.

    Identical fingerprints are deduplicated with map-side aggregation before the pair search.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(distinct, max_distance, bucket_limit)
    )
    components = distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "least", coalesce("root", "fingerprint").alias("root")
    )
    representatives = components.groupBy("root").agg(F.min("least").alias("leader"))
    return components.join(representatives, "root").select("fingerprint", "leader")


def find_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Matches are transitive, and ``component_id`` is the minimum id in the connected component. Null
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Rows with a null id still connect other rows, but ``component_id`` is null only if every id in
    the component is null. Other columns are ignored.
    """
    fingerprints = materialize(compute_simhashes(documents, col("doc_id"), width))
    return fingerprints.join(
        _find_component_representatives(fingerprints, max_distance, bucket_limit),
        "fingerprint",
    ).select(
        col("key").alias("doc_id"), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the minimum id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, then arbitrarily. Texts are shuffled only if the set of rows to drop is too large to
    broadcast.
    """
    row_key = struct(
        isnull("doc_id").alias("is_null"), "doc_id", xxhash64("text").alias("text_hash")
    )
    join_key = unique_column_name(documents, "identity")
    fingerprints = materialize(compute_simhashes(documents, row_key, width))
    duplicate_keys = broadcast_if_small(
        fingerprints.groupBy("fingerprint", "key")
        .count()
        .join(
            _find_component_representatives(fingerprints, max_distance, bucket_limit),
            "fingerprint",
        )
        .filter((col("key") != col("leader")) | (col("count") > 1))
        .select(
            col("key").alias(join_key), (col("key") == col("leader")).alias("leads")
        )
    )
    keyed = documents.withColumn(join_key, row_key)
    deduplicated = keyed.join(
        duplicate_keys.filter("leads"), join_key, "left_semi"
    ).dropDuplicates([join_key])
    return (
        keyed.join(duplicate_keys, join_key, "left_anti")
        .union(deduplicated)
        .drop(join_key)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its component."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
