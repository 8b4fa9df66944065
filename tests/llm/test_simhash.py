"""Test SimHash fingerprints, near-duplicate pairs and clusters against a brute-force reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_digest

from hazelake.llm import simhash
from tests.comparing import sorted_tuples
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    physical_plan,
    generate_text,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = b"".join(
        xxh64_digest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    )
    bit_counts = (
        np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(shingle_starts)).tobytes())


def reference_clusters(rows):
    """Return each row's doc_id, its fingerprint and the minimum doc_id in its cluster."""
    fingerprints = [reference_simhash(row[1]) for row in rows]
    clusters = {value: {value} for value in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [(row[0], value) for row, value in zip(rows, fingerprints)]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    n
                    for n, value in doc_fingerprints
                    if value in clusters[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    words = generate_text(1, 2500).split()
    sliding_windows = [
        " ".join(words[start : start + 2000]) for start in range(0, 400, 8)
    ]
    texts = [
        *sliding_windows,
        *(generate_text(n % 20, 50) for n in range(40)),
        generate_text(3, 50).upper(),
        "É a",
        "é a",
    ]
    return [
        *zip(Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 4), (1, 30), (2, 1024), (2, 12), (3, 100)]
)
def test_finds_all_near_duplicate_pairs_despite_bucket_skew(
    spark, distance, bucket_limit
):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        bucket_limit,
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    }
    assert set(sorted_tuples(pairs_df)) == expected
    assert "NestedLoop" not in physical_plan(
        pairs_df
    ) and "Cartesian" not in physical_plan(pairs_df)


def test_clusters_include_transitive_near_duplicates(spark, tmp_path, rows):
    make_documents_df(spark, rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = reference_clusters(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5
    assert Counter(
        sorted_tuples(simhash.near_duplicate_classes(spark, str(tmp_path)))
    ) == Counter(expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, rows):
    documents_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[2] for row in reference_clusters(rows)}
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []
