"""Tests for the column expressions and DataFrame helpers shared by the LLM operators."""

from itertools import accumulate
from operator import add
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit, nullif, repeat

from hazelake.llm.corpus import (
    ARROW_BATCH_BYTES,
    sample_labelled_documents,
    broadcast_if_small,
    configure_arrow_batch_size,
)
from hazelake.llm.text import running
from tests.comparing import sorted_tuples
from tests.llm.building import make_documents_df, physical_plan


def test_running_sum_and_max_carry_across_block_boundaries(spark):
    arrays = [
        Random(size).choices(range(1000), k=size)
        for size in (0, 1, 127, 128, 129, 1000)
    ]
    arrays_df = spark.createDataFrame(
        [(values,) for values in arrays], "values array<int>"
    )
    result_df = arrays_df.select(
        running(col("values"), add), running(col("values"), greatest)
    )
    expected = [
        ([*accumulate(values)], [*accumulate(values, max)]) for values in arrays
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for max_bytes in (10, 10_000):
            joined_df = spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            )
            assert ("Broadcast" in physical_plan(joined_df)) == (max_bytes == 10_000)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sample_respects_limit_and_contains_only_existing_documents(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)] * 2
    )
    labels_df = spark.range(1000).select(
        col("id").alias("doc_id"), nullif("id", lit(3)).alias("label")
    )
    assert (
        len(set(sorted_tuples(sample_labelled_documents(documents_df, labels_df, 5))))
        == 5
    )
    assert (
        len(sorted_tuples(sample_labelled_documents(documents_df, labels_df, 50))) == 19
    )


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    configure_arrow_batch_size(spark)
    texts_df = spark.range(200, numPartitions=1).select(
        repeat(lit("a"), 100_000).alias("text")
    )
    assert (
        max(sorted_tuples(texts_df.mapInArrow(get_batch_sizes, "size long")))[0]
        < ARROW_BATCH_BYTES + 200_000
    )
