"""Extract the main text of web pages using per-host wrapper induction.

The first job aligns each host's pages into a wrapper, shuffling only their structure (shape). The
second joins the wrappers to the pages and extracts the text in the article slots.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from hazelake.llm import wrappers
from hazelake.llm.articles import extract_article_text
from hazelake.llm.corpus import (
    ARROW_BATCH_BYTES,
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    read_pages,
    configure_arrow_batch_size,
)
from hazelake.llm.text import sanitise_text
from hazelake.llm.urls import url_host
from hazelake.llm.wrappers import Node

# A host's pages are aligned in parallel in up to this many buckets (the "lane" column), and the
# per-bucket wrappers are then merged.
NUM_BUCKETS = 4096

_PARTIALS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "lane": pa.int64(),
        "shape": pa.int64(),
        "wrapper": pa.string(),
    }
)
_PARTIALS_DDL = "host string, lane long, shape long, wrapper string"


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with the JSON ``wrapper`` learnt from all its pages.

    Pages with the same shape are pre-aggregated map-side. Shapes are then aligned in hash order,
    so the result does not depend on the input partitioning. A wrapper retains every node's counts
    and digest, regardless of page size or node frequency.
    """

    def merge_partials(partials: DataFrame) -> DataFrame:
        partitioned = partials.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "shape"
        )
        return partitioned.mapInArrow(_merge_bucket_wrappers, _PARTIALS_DDL)

    configure_arrow_batch_size(pages.sparkSession)
    host_pages = pages.select(
        url_host("url").alias("host"), sanitise_text("html").alias("html")
    )
    per_bucket = merge_partials(
        host_pages.mapInArrow(_aggregate_by_shape, _PARTIALS_DDL)
    )
    per_host = merge_partials(
        per_bucket.withColumns({"lane": lit(0).cast("long"), "shape": col("lane")})
    )
    return per_host.select("host", "wrapper")


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def _batch_partials(
    rows: Iterable[tuple[str, int, int, Node]],
) -> Iterator[pa.RecordBatch]:
    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*records))), schema=_PARTIALS_SCHEMA)

    buffer, buffer_size = [], 0
    for *keys, wrapper in rows:
        buffer.append((*keys, wrappers.to_json(wrapper)))
        buffer_size += len(buffer[-1][-1])
        if buffer_size >= ARROW_BATCH_BYTES:
            yield to_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield to_batch(buffer)


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partials: dict[tuple[str, int], Node] = {}
        for host, html in _iter_rows(batch):
            page, _ = wrappers.build_page_wrapper(html)
            digest = blake2b(wrappers.expression(page).encode(), digest_size=7).digest()
            key = host, int.from_bytes(digest)
            partials[key] = (
                wrappers.generalise(partials[key], page) if key in partials else page
            )
        yield from _batch_partials(
            (host, shape % NUM_BUCKETS, shape, wrapper)
            for (host, shape), wrapper in partials.items()
        )


def _merge_bucket_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_bucket(bucket: Iterable[tuple]) -> Node:
        shape_wrappers = (
            reduce(wrappers.generalise, (wrappers.from_json(row[-1]) for row in rows))
            for _, rows in groupby(bucket, itemgetter(2))
        )
        return reduce(wrappers.generalise, shape_wrappers)

    buckets = groupby(
        (row for batch in batches for row in _iter_rows(batch)), itemgetter(0, 1)
    )
    return _batch_partials((*key, 0, merge_bucket(bucket)) for key, bucket in buckets)


def extract_main_text(
    pages: DataFrame,
    host_wrappers: DataFrame,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row.

    ``host_wrappers`` is the output of ``learn_wrappers`` for these pages or an earlier crawl. Null
    HTML or a page without an article produces empty text. Pages whose URL is null or has no host
    share one wrapper. Duplicate rows are preserved, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_wrapper = lru_cache(maxsize=256)(wrappers.from_json)
        for batch in batches:
            rows = _iter_rows(batch.select(["html", "wrapper"]))
            texts = [
                extract_article_text(html, wrapper and parse_wrapper(wrapper))
                for html, wrapper in rows
            ]
            yield batch.select([0, 1]).append_column(
                "text", pa.array(texts, pa.string())
            )

    configure_arrow_batch_size(pages.sparkSession)
    joined = (
        pages.select("page_id", "url", "html", url_host("url").alias("host"))
        .join(broadcast_if_small(host_wrappers, broadcast_bytes), "host", "left")
        .select("page_id", "url", sanitise_text("html").alias("html"), "wrapper")
    )
    extracted = joined.mapInArrow(extract, joined.schema[:2].add("text", "string"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn wrappers from all pages and extract the main text of each page."""
    pages = read_pages(spark, data_dir)
    return extract_main_text(pages, learn_wrappers(pages))
