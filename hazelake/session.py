"""Spark session setup and tuning, and concurrent execution of independent jobs."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# The default INT96 encoding has no statistics, which prevents time filters from skipping row groups.
TIMESTAMP_ENCODING = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Tuning only. Results are the same in any session, regardless of its time zone or ANSI mode.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMP_ENCODING,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each streaming query runs in its own session. These settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but a reading is about 15x larger in memory than on disk.
# At Spark's default sizes, a task that sorts or aggregates readings spills all of them.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Let a task keep writers open for up to this many partitions instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}

# On-disk input bytes per initial shuffle partition. AQE coalesces partitions that turn out small.
INPUT_BYTES_PER_PARTITION = 4 << 20
MAX_INITIAL_PARTITIONS = 10_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_ref_count_lock = threading.Lock()

# Local mode: use a throughput-oriented GC, reduce the cost of the subprocesses that Hadoop spawns
# for every local file, and list directories on the driver instead of in a Spark job.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        LOCAL_JAVA_OPTIONS if sys.platform == "linux" else ""
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the lake. ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName("hazelake").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode, in a single process."""
    return _is_local(spark.sparkContext.master)


def task_slots(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def apply_task_defaults(spark: SparkSession) -> None:
    """Apply any ``TASK_SETTINGS`` that the user has not set.

    They are not restored afterwards, because Spark reads them only when an action runs.
    """
    for key, value in TASK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial partition count of batch shuffles to the input size, never lowering it."""
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_INITIAL_PARTITIONS
    )
    if target_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or task_slots(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS, target_partitions)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make writes and streams started in this block clean up their shuffle files on completion.

    Spark otherwise keeps the files until garbage collection, so they accumulate across the steps of
    a job. Blocks may overlap, and a setting configured by the user is left unchanged.
    """
    with _ref_count_lock:
        is_managed = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _ref_count_lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle.

    Results are returned in input order. An exception is raised only after all jobs have finished.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
