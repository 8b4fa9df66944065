"""Test token ids against the reference tokenizer, and packing invariants and round trips."""

import os
from collections import Counter
from itertools import combinations, pairwise
from math import ceil
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hazelake.llm import packing, tokens
from hazelake.llm.corpus import read_documents
from tests.comparing import sorted_tuples
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_str(tokens.Vocabulary.read().definition)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize(
    ("name", "by_words"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name, by_words):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100_000)
    vocabulary = tokens.Vocabulary.read(str(Path(os.environ["TOKENIZER_DIR"], name)))
    assert vocabulary.by_words == by_words
    encoder = tokens.Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rng = Random(5)
    parts = [
        *"  \n\n\t\r.,.'é×ß1\x1c\x85\xa0\u2003\u3000語\U0001f600\0",
        "the",
        "'s",
        "A",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(500)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_fully_cached_and_empty_texts_match_reference_tokenizer():
    encoder = tokens.Encoder(tokens.Vocabulary.read())
    for text in ("", "", generate_text(1, 200), generate_text(1, 200), ""):
        ids, offsets = encoder.encode(pa.array([text]))
        [(*_, expected)] = reference_chunks([(0, text)], 2048)
        assert ids.astype("<u4").tobytes() == expected[:-4] and offsets.tolist() == [
            0,
            len(ids),
        ]


def test_best_two_fit_saves_a_bin_by_swapping_smallest_item_for_two():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in packing.best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@pytest.mark.parametrize("seed", range(20))
def test_bin_fill_matches_brute_force_best_swap(seed):
    rng = Random(seed)
    lengths = [rng.randint(1 + seed, 100) for _ in range(60)]
    remaining = sorted(lengths, reverse=True)
    bins = list(packing.best_two_fit(lengths, 100))
    assert sorted(sum(bins, [])) == list(range(60))
    for items in bins:
        greedy, skipped = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 100 else skipped).append(length)
        swap_fills = (
            sum(greedy[:-1]) + sum(pair)
            for pair in combinations(skipped, 2)
            if greedy[1:]
        )
        assert sum(lengths[item] for item in items) == max(
            [sum(greedy), *(fill for fill in swap_fills if fill <= 100)]
        )
        for item in items:
            remaining.remove(lengths[item])


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    rows = (
        [(n, generate_text(n, n % 50)) for n in range(200)]
        + [(200 + n, " a" * n) for n in (62, 63, 64, 127)]
        + EDGE_CASE_DOCUMENTS
    )
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows, clashing=True), capacity=64, pool_documents=80
    ).cache()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64 * 4
    unpacked_chunks = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            bytes(sequences[row.sequence_id][row.offset * 4 :][: row.length * 4]),
        )
        for row in packed_df.collect()
    )
    packed_df.unpersist()
    assert unpacked_chunks == Counter(reference_chunks(rows, 64))


def test_large_pool_is_fully_packed_in_batches(spark):
    chunks_df = spark.range(1000).selectExpr(
        "id AS doc_id", "id * 7 % 20 + 1 AS length"
    )
    packed_df = packing.assign_sequences(
        chunks_df, pools=1, capacity=20, turn_pieces=300
    )
    assert sorted_tuples(packed_df, "doc_id", "length") == sorted_tuples(chunks_df)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) == 20
        and len(sequence_lengths) <= sequence_lengths.total() / 20 + 4
    )


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, small_dir):
    plan = (
        packing.packing_plan(spark, small_dir)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    expected = reference_chunks(
        sorted_tuples(read_documents(spark, small_dir), "doc_id", "text"), 2048
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert plan[columns].to_numpy().tolist() == [
        [*chunk, crc32(ids)] for *chunk, ids in expected
    ]
    assert plan.sequence_id.nunique() <= ceil(plan.length.sum() / 2048) + 1


def test_handles_empty_input_and_empty_texts(spark):
    assert packing.pack_documents(make_documents_df(spark, [])).collect() == []
    assert sorted_tuples(
        packing.pack_documents(make_documents_df(spark, [(1, None), (2, "")])),
        "length",
        "offset",
    ) == [(1, 0), (1, 1)]
