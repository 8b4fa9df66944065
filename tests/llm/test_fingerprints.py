"""Test bottom-k sketches against exact shingle sets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_digest

from hazelake.llm import fingerprints
from hazelake.llm.fingerprints import SKETCH_SIZE, sketch
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def shingles(text):
    words = (text or "").encode().split()
    return {
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_sketch(*texts):
    hashes = {
        int.from_bytes(xxh64_digest(shingle, 42), signed=True)
        for text in texts
        for shingle in shingles(text)
    }
    return sorted(hashes)[:SKETCH_SIZE]


def compute_similarity_scores(spark, pairs):
    left, right = sketch("one"), sketch("other")
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return list(
        map(
            tuple,
            pairs_df.select(
                fingerprints.estimate_jaccard(left, right),
                fingerprints.estimate_containment(left, right),
            ).collect(),
        )
    )


def test_sketches_and_shingle_counts_for_edge_case_documents(spark):
    rows = fingerprints.fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    for row in rows:
        exact_count = len(shingles(row.text))
        assert row.sketch == reference_sketch(row.text)
        assert row.n_shingles == pytest.approx(
            exact_count, rel=0.3 if exact_count >= SKETCH_SIZE else 0
        )
    assert (
        fingerprints.fingerprint_documents(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize(("n_words", "error"), [(100, 0), (4000, 0.15)])
def test_jaccard_and_containment_estimates_are_within_tolerance(spark, n_words, error):
    words = generate_text(4, n_words).split()
    stride = n_words // 10
    pairs = [
        (
            " ".join(words[start * stride : (start + 3) * stride]),
            " ".join(words[: 6 * stride]),
        )
        for start in range(8)
    ]
    for estimates, texts in zip(compute_similarity_scores(spark, pairs), pairs):
        left, right = map(shingles, texts)
        assert estimates == pytest.approx(
            (len(left & right) / len(left | right), len(left & right) / len(left)),
            abs=error,
        )


def test_similarity_of_empty_equal_and_size_skewed_texts(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", ""),
        ("a  b", "a\nb"),
        ("a", generate_text(1, 50_000)),
    ]
    assert compute_similarity_scores(spark, pairs) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, None),
    ]


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(5, 3000).split()
    chunks = [" ".join(words[start : start + 304]) for start in range(0, 3000, 300)]
    rows = [(1, chunk) for chunk in chunks * 2] + [
        (None, "a b"),
        (None, None),
        (2, None),
    ]
    merged_df = fingerprints.merge_sketches_by_group(
        fingerprints.fingerprint_documents(make_documents_df(spark, rows)), ["doc_id"]
    )
    assert dict(merged_df.collect()) == {
        1: reference_sketch(" ".join(words)),
        None: reference_sketch("a b"),
        2: [],
    }
    merged_sketch = fingerprints.merge(sketch(lit(chunks[0])), sketch(lit(chunks[1])))
    assert spark.range(1).select(merged_sketch).first()[0] == reference_sketch(
        *chunks[:2]
    )
