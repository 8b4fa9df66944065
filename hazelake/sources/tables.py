"""Read and write stored tables with fixed schemas."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    shiftright,
    trunc,
    xxhash64,
)

from hazelake.functions import clock
from hazelake.session import releasing_shuffles
from hazelake.sources import storage

BATCH_ID = "batch_id"

# Partition column of the large tables: the UTC month of a row's ``timestamp``.
READING_MONTH = "reading_month"

# Batch ID of rows rewritten by a repair. Streaming reads skip them.
REWRITTEN_BATCH_ID = -1

# Bytes per micro-batch for a rate-limited stream, which bounds the work repeated after a failure.
PORTION_BYTES = 1 << 40

# Maximum number of incoming key hashes (32 MB) to broadcast when matching against stored rows.
MAX_BROADCAST_KEYS = 4_000_000

# Above that, use a Bloom filter with this many keys per 64-bit word, or more to stay within 32 MB.
_KEYS_PER_WORD = 8

# Duplicate rows compress to almost nothing, and Spark splits input by bytes. Without a limit on
# records per file, a downstream reader would get them all in one task.
FILE_OPTIONS = {
    "maxRecordsPerFile": "5000000",
    # A task cannot read less than one row group.
    "parquet.block.size": str(8 << 20),
    "parquet.compression": "zstd",
}

_WRITE_OPTIONS = {**FILE_OPTIONS, "partitionOverwriteMode": "dynamic"}
_SINGLE_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, storage layout and schema as ``name type`` pairs.

    ``partition_by`` lists the partition columns. ``sort_by`` sets the sort order within each file
    of an overwritten partition; appended rows keep their order. ``key`` identifies a row and
    defaults to all columns. ``hidden`` columns are stored for internal use by jobs. ``layer``
    selects the lake root that the table is stored under.

    If ``gathered`` is set, rows are rebalanced by partition before writing. A large table with few
    partitions can skip that shuffle, as each task already writes well-sized files.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()
    layer: str = "gold"
    gathered: bool = True

    @classmethod
    def per_batch(cls, name: str, schema: str, layer: str = "gold") -> Self:
        """Create a spec partitioned by batch ID, for streaming writes with ``Table.put_batch``."""
        return cls(name, f"{schema}, {BATCH_ID} bigint", (BATCH_ID,), layer=layer)

    @classmethod
    def per_month(cls, name: str, schema: str, layer: str) -> Self:
        """Create a spec partitioned by ``READING_MONTH``."""
        hidden = (f"{READING_MONTH} date",)
        return cls(
            name, schema, (READING_MONTH,), hidden=hidden, layer=layer, gathered=False
        )

    @classmethod
    def replaced_whole(cls, name: str, schema: str, key: tuple[str, ...] = ()) -> Self:
        """Create a spec for ``Table.replace_all``, with one partition Spark can swap safely."""
        hidden = (f"{_SINGLE_PARTITION_COLUMN} int",)
        return cls(
            name,
            schema,
            (_SINGLE_PARTITION_COLUMN,),
            key,
            hidden=hidden,
            gathered=False,
        )

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def stored_schema(self) -> str:
        return ", ".join([self.schema, *self.hidden])

    @property
    def stored_columns(self) -> list[str]:
        return [field.split()[0] for field in self.stored_schema.split(",")]


@dataclass(frozen=True)
class Table:
    """A table that follows a ``TableSpec``, stored as a folder or, for inputs, a single file."""

    spark: SparkSession
    spec: TableSpec
    path: str
    file_format: str

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema. Its limit lets Spark prune joins."""
        return self._nothing().select(self.spec.columns)

    def read(self) -> DataFrame:
        """Read the table as a batch DataFrame, which is empty if the table does not exist yet."""
        return self.stored().select(self.spec.columns)

    def stored(self) -> DataFrame:
        """Read the table, including its hidden columns."""
        if not self.exists():
            return self._nothing()
        reader = self.spark.read.format(self.file_format).schema(
            self.spec.stored_schema
        )
        return reader.load(self.path).select(self.spec.stored_columns)

    def stream(self, in_portions: bool = False) -> DataFrame:
        """Read the table as a stream of existing and newly appended rows.

        ``in_portions`` limits the bytes per micro-batch. Do not use it with a watermark: files are
        not ordered by event time, so one micro-batch would make the next one's rows late.
        """
        path = self.path
        if storage.is_file(self.spark, path):
            # The file source accepts a folder or a glob pattern, but not a single file.
            path = f"{storage.escape_glob(path[:-1])}[{path[-1]}]"
        reader = self.spark.readStream.format(self.file_format).schema(
            self.spec.stored_schema
        )
        if in_portions:
            reader = reader.option("maxBytesPerTrigger", PORTION_BYTES)
        df = reader.load(path)
        if BATCH_ID in df.columns:
            df = df.filter(~col(BATCH_ID).eqNullSafe(REWRITTEN_BATCH_ID))
        return df.select(self.spec.columns)

    def files(self) -> dict[str, list[str]]:
        """Return the sorted data file names for each partition folder."""
        files_by_partition = defaultdict(list)
        depth = len(self.spec.partition_by)
        for file in sorted(self.stored().inputFiles()):
            *folders, name = unquote(file).split("/")[-depth - 1 :]
            files_by_partition["/".join(folders)].append(name)
        return dict(files_by_partition)

    def folder_of(self, *values: object) -> str:
        """Return the relative partition path for the given numeric, date or boolean values."""
        texts = (
            _NULL_PARTITION if value is None else str(value).lower() for value in values
        )
        return "/".join(
            f"{name}={text}" for name, text in zip(self.spec.partition_by, texts)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, leaving existing ones untouched."""
        self.save(self._clustered(df), "append")

    def append_once(self, df: DataFrame, name: str, write_id: Column) -> None:
        """Append rows idempotently, tagging them with a unique ``write_id`` in column ``name``.

        If an earlier attempt with that ID was interrupted, only the missing rows are appended.
        """
        df = self._completed(df.withColumn(name, write_id))
        written_df = self.stored().filter(col(name) == write_id)
        self.append(df if written_df.isEmpty() else df.exceptAll(written_df))

    def replace_partitions(
        self, df: DataFrame, to_clear: Collection[Sequence] = ()
    ) -> None:
        """Overwrite the partitions in ``df``, and truncate those in ``to_clear`` that get no rows.

        Spark swaps the files only after the new ones are complete, so ``df`` may be derived
        from this table, and a failed task or lost executor leaves the table unchanged.
        """
        if not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} has no partitions to replace")
        files_before = self.files() if to_clear else {}
        df = self._clustered(df)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, *self.spec.sort_by)
        self.save(df, "overwrite")
        files_after = self.files() if files_before else {}
        for folder in {
            self.folder_of(*values) for values in to_clear
        } & files_before.keys():
            if files_before[folder] == files_after[folder]:
                empty_df = self._nothing().drop(*self.spec.partition_by)
                empty_df.write.save(
                    f"{self.path}/{folder}", self.file_format, "overwrite"
                )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite all rows of a table declared with ``TableSpec.replaced_whole``."""
        self.replace_partitions(df.withColumn(_SINGLE_PARTITION_COLUMN, lit(0)), [[0]])

    def put_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, which is overwritten on replay."""
        if self.spec.partition_by != (BATCH_ID,):
            raise ValueError(f"{self.spec.name} is not partitioned by {BATCH_ID}")
        self.save(df.withColumn(BATCH_ID, lit(batch_id).cast("long")), "overwrite")

    def touched_by(self, df: DataFrame) -> Column:
        """Build a partition pruning predicate that matches every partition in ``df``.

        Only partition values are collected, and their number is bounded by the date range.
        """
        names = self.spec.partition_by
        value_sets = df.agg(*map(collect_set, names)).first()
        return reduce(
            and_, (col(name).isin(values) for name, values in zip(names, value_sets))
        )

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions in ``df`` with ``combine(their existing rows, df)``."""
        if not self.exists():
            self.replace_partitions(combine(self.empty(), df))
            return
        with storage.cached(df):
            self.replace_partitions(
                combine(self.read().filter(self.touched_by(df)), df)
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows idempotently, replacing existing rows with the same key."""
        self.merge(
            df, lambda existing, new: self._without(existing, new).unionByName(new)
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows with new keys idempotently. Keys must be unique within ``df``."""
        if not self.exists():
            self.append(df)
            return
        with storage.cached(self._completed(df)) as df:
            self.append(self.missing(df))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. The key must determine the partition.

        Only the partitions in ``df`` are read. The scan is filtered by broadcast key hashes, or a
        Bloom filter for large inputs, so the shuffle scales with ``df`` rather than the table.
        """
        existing_df = self.stored()
        if self.spec.partition_by:
            existing_df = existing_df.filter(self.touched_by(df))
        key_hash = xxhash64(*(self.spec.key or self.spec.columns))
        row_count = df.count()
        if row_count <= MAX_BROADCAST_KEYS:
            hashes_df = broadcast(df.select(key_hash.alias("_wanted")))
            existing_df = existing_df.join(
                hashes_df, key_hash == col("_wanted"), "left_semi"
            )
        else:
            num_words = min(row_count // _KEYS_PER_WORD, MAX_BROADCAST_KEYS) + 1
            existing_df = _apply_bloom_filter(existing_df, df, key_hash, num_words)
        return self._without(df, existing_df)

    def save(self, df: DataFrame, mode: str, **options: str) -> None:
        """Write rows without repartitioning: each task writes a file for each table partition."""
        df = self._completed(df)
        partition_cols = list(self.spec.partition_by)
        with releasing_shuffles(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS | options).save(
                self.path, self.file_format, mode, partition_cols
            )

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self.spec.stored_schema).limit(0)

    def _completed(self, df: DataFrame) -> DataFrame:
        """Select the stored columns, filling in defaults for missing hidden columns."""
        defaults = {READING_MONTH: reading_month(), BATCH_ID: lit(None).cast("long")}
        missing = set(self.spec.stored_columns) - set(df.columns)
        filled_df = df.withColumns(
            {name: defaults[name] for name in missing & defaults.keys()}
        )
        return filled_df.select(self.spec.stored_columns)

    def _without(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against ``other_df`` on the table's key, using null-safe equality."""
        key = self.spec.key or self.spec.columns
        conditions = [
            col(f"row.{name}").eqNullSafe(col(f"other.{name}")) for name in key
        ]
        return df.alias("row").join(other_df.alias("other"), conditions, "left_anti")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files, splitting large partitions across tasks."""
        df = self._completed(df)
        partition_cols = self.spec.partition_by
        return (
            df.hint("rebalance", *partition_cols)
            if partition_cols and self.spec.gathered
            else df
        )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_hash: Column, num_words: int
) -> DataFrame:
    """Filter ``df`` with a Bloom filter built from ``keys_df``. False positives are possible."""
    hash_col = col("_hash")
    word_index = pmod(shiftright(hash_col, 18), lit(num_words))
    offsets = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    mask = reduce(Column.bitwiseOR, bits)
    by_word = keys_df.select(key_hash.alias("_hash")).groupBy(word_index.alias("_word"))
    bloom_df = broadcast(by_word.agg(bit_or(mask).alias("_bits")))
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return (
        df.withColumn("_hash", key_hash)
        .join(bloom_df, might_contain, "left_semi")
        .drop("_hash")
    )


def reading_month() -> Column:
    """Return the expression that computes a row's ``READING_MONTH``."""
    return trunc(clock.to_utc_date("timestamp"), "month")


def content_checksum(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum that is independent of row order and file layout."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20, 0)")))
