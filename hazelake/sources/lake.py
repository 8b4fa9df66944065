"""Data lake layout: table locations (``NAME.parquet``) and the catalog database."""

from collections.abc import Mapping
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hazelake.session import apply_task_defaults, scale_shuffle_partitions
from hazelake.sources import storage
from hazelake.sources.tables import Table, TableSpec

FORMAT_SETTING = "spark.hazelake.format"
LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Storage locations for job inputs, outputs and streaming checkpoints.

    Each table and its checkpoint are stored under their layer's root, which is ``root`` unless
    overridden in ``layer_roots``. Input tables (reference data, responses and bronze) are read from
    ``source`` if given, and otherwise from the bronze layer.

    ``file_format`` is a Spark data source name. It defaults to the ``FORMAT_SETTING`` config value,
    which is always used for a separate source.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        database: str | None = None,
        layer_roots: Mapping[str, str] | None = None,
        file_format: str | None = None,
    ) -> None:
        folders = dict.fromkeys(LAYERS, root) | dict(layer_roots or {})
        if len(folders) != len(LAYERS):
            raise ValueError(f"the layers are {', '.join(LAYERS)}")
        apply_task_defaults(spark)
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.roots = {
            layer: storage.qualify_path(spark, path) for layer, path in folders.items()
        }
        self.source = (
            storage.qualify_path(spark, source) if source else self.roots["bronze"]
        )
        self.holds_its_input = self.source == self.roots["bronze"]
        gold_hash = sha256(self.roots["gold"].encode()).hexdigest()
        self.database = database or f"hazelake_{gold_hash[:12]}"
        default_format = spark.conf.get(FORMAT_SETTING, "parquet")
        self.file_format = file_format or default_format
        self._source_format = (
            self.file_format if self.holds_its_input else default_format
        )

    @classmethod
    def trial(cls, spark: SparkSession, source: str | None = None) -> Self:
        """Create a lake in the shared scratch folder, for jobs that must not modify ``source``."""
        return cls(spark, storage.create_scratch_folder(spark), source)

    def without_source(self) -> Self:
        """Return the same lake, configured to read input from its own bronze layer."""
        return type(self)(
            self.spark, self.root, None, self.database, self.roots, self.file_format
        )

    def input(self, spec: TableSpec) -> Table:
        """Return an input table. Unlike a derived table, it must already exist."""
        table = self._table_in(self.source, spec, self._source_format)
        if not table.exists():
            raise FileNotFoundError(
                f"input table {spec.name} not found at {table.path}"
            )
        scale_shuffle_partitions(
            self.spark, storage.size_in_bytes(self.spark, table.path)
        )
        return table

    def table(self, spec: TableSpec) -> Table:
        """Return a table that jobs append to or overwrite by partition."""
        return self._table_in(self.roots[spec.layer], spec, self.file_format)

    def progress_folder(self, spec: TableSpec) -> str:
        """Return the checkpoint location (offsets, watermark, state) for streaming into a table."""
        return f"{self.roots[spec.layer]}/progress/{spec.name}"

    def catalog_name(self, spec: TableSpec) -> str:
        return f"{self.database}.{spec.name}"

    def register(self, table: Table) -> None:
        """Register a table's current files in the catalog as an external table, without copying."""
        spark = self.spark
        name = self.catalog_name(table.spec)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": self.database, "path": f"{self.roots['gold']}/catalog"},
        )
        if spark.catalog.tableExists(name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": name, "path": table.path},
            )
        else:
            partition_cols = ", ".join(table.spec.partition_by)
            partition_clause = (
                f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
            )
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({table.spec.stored_schema}) "
                f"USING {table.file_format} {partition_clause} LOCATION :path",
                {"name": name, "path": table.path},
            )
        if table.spec.partition_by:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)

    def published(self, spec: TableSpec) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.catalog_name(spec)).select(spec.columns)

    def _table_in(self, folder: str, spec: TableSpec, file_format: str) -> Table:
        return Table(
            self.spark, spec, f"{folder}/{spec.name}.{file_format}", file_format
        )


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table of the lake at ``data_dir`` as a batch DataFrame."""
    return Lake(spark, data_dir).input(spec).read()
