"""Run streaming queries with the ``availableNow`` trigger: process all available input, then stop.

Each query is checkpointed in the lake under the name of its target table. After a stop or a
failure, a rerun resumes from the checkpoint without losing or duplicating rows.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazelake.session import TIMESTAMP_ENCODING, is_local, releasing_shuffles
from hazelake.sources.lake import Lake
from hazelake.sources.tables import (
    BATCH_ID,
    FILE_OPTIONS,
    READING_MONTH,
    TableSpec,
    reading_month,
)

log = logging.getLogger(__name__)

# Allowed lateness for a live feed and for a two-week backfill, respectively.
WATERMARK_DELAY = timedelta(minutes=10)
CATCH_UP_WATERMARK_DELAY = timedelta(days=15)

STREAM_SETTINGS = {
    **TIMESTAMP_ENCODING,
    # Merge session windows within each partition, so tasks shuffle sessions instead of readings.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Unless the user sets a provider, keep state on executor disks and upload only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}

# Local renames are atomic and Hadoop already checksums local files. Spark's default way of
# guaranteeing both spawns several processes for every checkpoint file.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_stream_start_lock = threading.Lock()


def with_watermark(df: DataFrame, lateness: timedelta) -> DataFrame:
    """Add a watermark on ``timestamp`` with ``lateness`` as the delay threshold."""
    return df.withWatermark("timestamp", f"{lateness // timedelta(seconds=1)} seconds")


def append_stream(lake: Lake, df: DataFrame, spec: TableSpec) -> StreamingQuery:
    """Append a stream to a table exactly once. Readers only see complete micro-batches.

    The file sink tracks the table's files in its metadata log, so it must be the only writer.
    """
    if READING_MONTH in spec.partition_by:
        df = df.withColumn(READING_MONTH, reading_month())
    writer = (
        df.select(spec.stored_columns)
        .writeStream.format(lake.file_format)
        .partitionBy(*spec.partition_by)
        .options(path=lake.table(spec).path, **FILE_OPTIONS)
    )
    return _run(lake, writer, spec)


def append_batches(
    lake: Lake,
    df: DataFrame,
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Append a stream exactly once to a table that repairs and compactions may rewrite.

    Each micro-batch is passed through ``transform`` and written with its batch ID.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.table(spec).append_once(
            transform(batch_df), BATCH_ID, lit(batch_id).cast("long")
        )

    return _run(lake, df.writeStream.foreachBatch(write_batch), spec)


def for_each_batch(
    lake: Lake,
    df: DataFrame,
    spec: TableSpec,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    Spark replays interrupted batches, so ``write_batch`` must be idempotent.
    Spark cannot prune columns through the callback, so select only the required ones in ``df``.
    """
    return _run(
        lake, df.writeStream.outputMode("update").foreachBatch(write_batch), spec
    )


def count_late_rows(query: StreamingQuery) -> int:
    """Count the rows that a query's stateful operators dropped for being behind the watermark."""
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return sum(op.numRowsDroppedByWatermark for op in operators)


def _run(lake: Lake, writer: DataStreamWriter, spec: TableSpec) -> StreamingQuery:
    checkpoint_dir = lake.progress_folder(spec)
    writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    settings = STREAM_SETTINGS | ROCKSDB_STATE_SETTINGS
    if is_local(lake.spark):
        settings["spark.sql.shuffle.partitions"] = str(
            lake.spark.sparkContext.defaultParallelism
        )
    if checkpoint_dir.startswith("file:"):
        settings |= LOCAL_CHECKPOINT_SETTINGS
    with _stream_start_lock, releasing_shuffles(lake.spark), _with_default_settings(
        lake.spark, settings
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("%s is up to date", spec.name)
    if n_dropped := count_late_rows(query):
        log.warning(
            "%s: dropped %d rows that arrived behind the watermark",
            spec.name,
            n_dropped,
        )
    return query


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
