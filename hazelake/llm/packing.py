"""Pack documents into fixed-length token sequences, splitting only those that are too long.

Uses best-two-fit bin packing (Friesen and Langston, "Analysis of a compound bin packing algorithm",
1991). Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
replaced by two unpacked chunks if that leaves less unused capacity.

Chunks are distributed round-robin into partitions (pools) that are packed independently. Each has a
representative sample of lengths, so partitioning wastes less than one sequence per partition.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
)

from hazelake.llm.corpus import (
    read_documents,
    unique_column_name,
    configure_arrow_batch_size,
)
from hazelake.llm.text import sanitise_text
from hazelake.llm.tokens import Encoder, Vocabulary, slice_bounds

SEQUENCE_TOKENS = 2048
END_ID = 0

# Target number of documents per packing task.
DOCUMENTS_PER_POOL = 16_384

# Long documents produce many chunks, so each task packs its partition in batches of this size.
PIECES_PER_BATCH = 1 << 18


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into chunks: ``doc_id``, index ``piece``, ``start``, ``length``, ``ids``.

    ``end_id`` is appended to each document's tokens; null or empty text yields only that token. A
    document longer than ``capacity`` is split so that only its first chunk may be shorter. ``ids``
    are little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    vocabulary = Vocabulary.read(tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][start:end])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"][start:end],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )
        # The worker is reused across tasks, and Arrow would otherwise retain the encoder's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select("doc_id", sanitise_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_and_chunk,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    length = np.minimum(end, capacity)
    offsets = (np.append(0, np.cumsum(length)) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


class _LengthIndex:
    """Index of unpacked items by length, searched with a bitset of the lengths and its reverse."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self._lengths, self._capacity = lengths, capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._present = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put(item)

    def put(self, item: int) -> None:
        length = self._lengths[item]
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or -1 if there is none."""
        return _highest_bit(self._present, max_length)

    def best_pair(self, lower: int, upper: int) -> tuple[int, ...]:
        """Return the most balanced length pair with the largest sum in (lower, upper], or ``()``."""
        for total in range(upper, lower, -1):
            candidates = self._present & (self._mirrored >> (self._capacity - total))
            skip_midpoint = total % 2 == 0 and len(self._items[total // 2]) < 2
            shorter = _highest_bit(candidates, total // 2 - skip_midpoint)
            if shorter > 0:
                return total - shorter, shorter
        return ()

    def _toggle(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, limit: int) -> int:
    return (bits & ((2 << limit) - 1)).bit_length() - 1


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item indexes in each bin. Lengths must be between 1 and ``capacity``."""
    unpacked = _LengthIndex(lengths, capacity)
    while unpacked.longest(capacity) > 0:
        items, remaining = [], capacity
        while (length := unpacked.longest(remaining)) > 0:
            items.append(unpacked.take(length))
            remaining -= length
        # Never swap out a bin's only item, since it would have to open a later bin anyway.
        shortest = lengths[items[-1]]
        if len(items) > 1 and (
            pair := unpacked.best_pair(shortest, shortest + remaining)
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(items.pop())
            items += replacements
        yield items


def count_pools(documents: DataFrame, pool_documents: int = DOCUMENTS_PER_POOL) -> int:
    """Return the number of partitions needed to pack the documents."""
    return max(1, ceil(documents.count() / pool_documents))


def _compute_placements(
    lengths: Sequence[int], capacity: int, sequence_ids: Iterator[int]
) -> pa.Array:
    placements = np.empty((2, len(lengths)), np.int64)
    for items, sequence_id in zip(best_two_fit(lengths, capacity), sequence_ids):
        offset = 0
        for item in items:
            placements[:, item] = sequence_id, offset
            offset += lengths[item]
    return pa.StructArray.from_arrays(list(placements), ["sequence_id", "offset"])


def assign_sequences(
    chunks: DataFrame,
    pools: int,
    capacity: int = SEQUENCE_TOKENS,
    turn_pieces: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Only the lengths are sent to Python; the rows stay buffered in Spark, which can spill them.
    Chunks of equal length are ordered by their other columns, so task retries produce the same
    packing.
    """

    def pack_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = (length for batch in batches for length in batch.to_pylist())
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        while batch_lengths := list(islice(lengths, turn_pieces)):
            yield _compute_placements(batch_lengths, capacity, sequence_ids)

    # Placements depend on the partition's other rows, so Spark must not filter or reorder them first.
    pack_udf = arrow_udf(
        pack_partition, "sequence_id long, offset long"
    ).asNondeterministic()
    chunks, placement_col = chunks.drop("sequence_id", "offset"), unique_column_name(
        chunks, "place"
    )
    partitioned_df = chunks.repartition(pools).sortWithinPartitions(*chunks.columns)
    return partitioned_df.withColumn(placement_col, pack_udf("length")).select(
        *chunks.columns, f"{placement_col}.*"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pool_documents: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Return the output of ``chunk_documents`` with ``sequence_id`` and ``offset`` added.

    Every input row is packed, including rows with null or duplicate IDs.
    """
    chunks = chunk_documents(documents, tokenizer_file, capacity, end_id)
    return assign_sequences(chunks, count_pools(documents, pool_documents), capacity)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks by ``sequence_id`` into unpadded ``ids``, with ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token IDs."""
    documents = read_documents(spark, data_dir)
    chunks = (
        chunk_documents(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return assign_sequences(chunks, count_pools(documents))
