"""Compact the small files created by nightly appends to the gold environment table."""

from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    from_json,
    isnull,
    lit,
)

from hazelake.feeds import AIR, LOCATION
from hazelake.operators.enrichment import enrich
from hazelake.plans.silver import join_bronze_history
from hazelake.sources import storage
from hazelake.sources.lake import Lake
from hazelake.sources.schemas import BRONZE, GOLD_ENVIRONMENT
from hazelake.sources.tables import READING_MONTH, Table, content_checksum

TARGET_FILE_BYTES = 128 << 20


class FileStats(NamedTuple):
    """Data file count and total size in bytes for a monthly partition."""

    files: int
    size: int

    def suits(self, target_bytes: int) -> bool:
        """Return whether files average half to twice the target size, allowing one extra file."""
        return (
            self.size / (2 * target_bytes)
            <= self.files
            <= 1 + 2 * self.size / target_bytes
        )


def monthly_file_stats(table: Table) -> dict[date, FileStats]:
    """Return file statistics for each monthly partition of a table."""
    return {
        date.fromisoformat(partition_dir.partition("=")[2]): FileStats(
            len(file_names),
            storage.size_in_bytes(table.spark, f"{table.path}/{partition_dir}"),
        )
        for partition_dir, file_names in table.files().items()
    }


def compact_gold(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each monthly gold environment partition into files of about ``target_bytes``.

    Skips the latest month, which still receives appends, and months already near the target file
    size. The data is unchanged, so no reports are recomputed.
    """
    table = lake.table(GOLD_ENVIRONMENT)
    for month, stats in sorted(monthly_file_stats(table).items())[:-1]:
        if not stats.suits(target_bytes):
            _compact_month(table, month, stats, target_bytes)


def _compact_month(
    table: Table, month: date, stats: FileStats, target_bytes: int
) -> None:
    """Compact a month into a staging table, verify its checksum, then overwrite the partition.

    Compaction improves compression, so the final file count is based on the staged size.
    """

    def read_partition(source: Table) -> DataFrame:
        return source.stored().filter(
            col(READING_MONTH) == lit(str(month)).cast("date")
        )

    def write_partition(
        source: Table, source_stats: FileStats, destination: Table
    ) -> None:
        df = read_partition(source)
        num_files = ceil(source_stats.size / target_bytes)
        # Only splitting files needs a shuffle. Preserving row order also improves compression.
        can_coalesce = num_files <= min(source_stats.files, df.rdd.getNumPartitions())
        output_df = (
            df.coalesce(num_files) if can_coalesce else df.repartition(num_files)
        )
        destination.save(output_df, "overwrite", maxRecordsPerFile="0")

    def compute_checksum(source: Table) -> str:
        return (
            read_partition(source)
            .agg(content_checksum(table.spec.stored_columns))
            .first()[0]
        )

    staging = Table(
        table.spark,
        table.spec,
        storage.create_scratch_folder(table.spark),
        table.file_format,
    )
    write_partition(table, stats, staging)
    if compute_checksum(staging) != compute_checksum(table):
        raise RuntimeError(
            f"the merged copy of {month:%Y-%m} differs; its old files are kept"
        )
    if staging_stats := monthly_file_stats(staging).get(month):
        write_partition(staging, staging_stats, table)


def gold_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write gold with one file per run and month, compact it, and return monthly statistics."""
    lake = Lake.trial(spark, data_dir)
    table = lake.table(GOLD_ENVIRONMENT)
    run_ids = lake.input(BRONZE[AIR]).read().agg(collect_set("run_id")).first()[0]
    partition_id = (
        array_position(from_json(lit(str(run_ids)), "array<long>"), col("run_id")) - 1
    )
    joined = join_bronze_history(lake, ["run_id"]).repartitionById(
        max(len(run_ids), 1), partition_id.cast("int")
    )
    table.save(enrich(joined), "append")

    stats_before = monthly_file_stats(table)
    compact_gold(lake, target_bytes)
    file_stats = spark.createDataFrame(
        [
            (month, month != max(stats_before), stats_before[month].files, *stats)
            for month, stats in monthly_file_stats(table).items()
        ],
        "month_start date, compacted boolean, "
        "files_before long, files_after long, bytes_after long",
    )
    row_stats = (
        table.stored()
        .groupBy(col(READING_MONTH).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("date")).alias("unpaired_rows"),
            count_distinct(*LOCATION, "timestamp").alias("location_hours"),
            avg("aqi").alias("avg_aqi"),
            avg("risk_score").alias("avg_risk_score"),
        )
    )
    return file_stats.join(row_stats, "month_start").select(
        *file_stats.columns[:2], *row_stats.columns[1:], *file_stats.columns[2:]
    )
