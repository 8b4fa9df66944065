"""Bundle rows with the same keys into one row to reduce shuffle and streaming state size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, LongType, ShortType, StructField, StructType

from hazelake.feeds import DEFAULT_DECIMALS
from hazelake.operators.planes import (
    MEMBERS,
    PACKED_COLUMNS,
    PLANES,
    make_packer,
    unpack_measures,
    scale_factor,
)

COPIES = "copies"

_OFFSET_MICROS = "micros_later"


def bundle_rows(
    df: DataFrame,
    value_cols: Sequence[str],
    can_bundle: Column,
    counted: bool = False,
    narrow: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Merge rows that differ only in ``value_cols`` into one row with an array per value column.

    Rows that do not satisfy ``can_bundle`` become single-row bundles. Rows are grouped only within
    an Arrow batch, which bounds bundle size and needs no shuffle or state, so streams work too.
    If ``counted``, identical rows are deduplicated and their counts stored in a ``COPIES`` array.

    If ``narrow``, a measure is stored in two bytes instead of eight when that is lossless for the
    whole bundle. Its values then move to ``narrow_column_name`` and the original array is empty.
    If ``packed``, all measures are encoded in ``PACKED_COLUMNS`` instead, for even smaller shuffles.
    """
    keys = [name for name in df.columns if name not in value_cols]
    double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
    measures = double_cols & DEFAULT_DECIMALS.keys()
    packed_measures = [name for name in value_cols if packed and name in measures]
    value_cols = [name for name in value_cols if name not in packed_measures]
    narrow_measures = [name for name in value_cols if narrow and name in measures]
    schema = StructType(
        [StructField(name, df.schema[name].dataType) for name in keys]
        + [
            StructField(name, ArrayType(df.schema[name].dataType))
            for name in value_cols
        ]
        + ([StructField(COPIES, ArrayType(LongType()))] if counted else [])
    )
    array_cols = schema.names[len(keys) :]
    for name in narrow_measures:
        schema.add(narrow_column_name(name), ArrayType(ShortType()))
    if packed_measures:
        for name, dtype in PACKED_COLUMNS.items():
            schema.add(name, dtype, nullable=False)
    narrow_specs = {
        name: (narrow_column_name(name), scale_factor(name)) for name in narrow_measures
    }
    pack = make_packer(packed_measures)

    def split_wide_narrow(
        lists: pa.ListArray, scale: float
    ) -> tuple[pa.ListArray, pa.ListArray]:
        doubles = lists.values.fill_null(0.0).to_numpy()
        offsets = lists.offsets.to_numpy()
        with np.errstate(invalid="ignore", over="ignore"):
            shorts = np.rint(doubles * scale).astype(np.int16)
        is_exact = (shorts / scale).view(np.int64) == doubles.view(np.int64)
        can_narrow = np.logical_and.reduceat(is_exact, offsets[:-1])
        sizes = np.diff(offsets)

        def mask_lists(keep_mask: np.ndarray, items: pa.Array) -> pa.ListArray:
            new_offsets = np.append(0, np.cumsum(sizes * keep_mask))
            return pa.ListArray.from_arrays(
                new_offsets, items.filter(np.repeat(keep_mask, sizes))
            )

        is_null = lists.values.is_null().to_numpy(zero_copy_only=False)
        return mask_lists(~can_narrow, lists.values), mask_lists(
            can_narrow, pa.array(shorts, mask=is_null)
        )

    def count_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": COPIES}
        )
        return pa.record_batch(
            [column.combine_chunks() for column in counts], counts.column_names
        )

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(count_duplicates, batches) if counted else batches:
            row_indices = np.arange(batch.num_rows)
            singleton_ids = np.where(
                batch["_shares"].to_numpy(zero_copy_only=False), -1, row_indices
            )
            columns = {name: batch[name] for name in keys} | {
                "_apart": singleton_ids,
                "_row": row_indices,
            }
            groups = pa.table(columns).group_by([*keys, "_apart"], use_threads=False)
            member_indices = groups.aggregate([("_row", "list")])[
                "_row_list"
            ].combine_chunks()
            offsets = member_indices.offsets
            order = member_indices.values
            first_indices = order.take(offsets[:-1])
            merged = {name: batch[name].take(first_indices) for name in keys}
            for name in array_cols:
                merged[name] = pa.ListArray.from_arrays(
                    offsets, batch[name].take(order)
                )
            for name, (narrow_col, scale) in narrow_specs.items():
                merged[name], merged[narrow_col] = split_wide_narrow(
                    merged[name], scale
                )
            if packed_measures:
                merged |= pack(
                    batch.select(packed_measures).take(order), offsets.to_numpy()
                )
            yield pa.record_batch([merged[name] for name in schema.names], schema.names)

    return df.withColumn("_shares", coalesce(can_bundle, lit(False))).mapInArrow(
        bundle_batches, schema
    )


def narrow_column_name(measure: str) -> str:
    """Return the name of the column that stores a measure as scaled integers in narrow bundles."""
    return f"{measure}_narrow"


def unbundle_rows(bundles: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode ``bundle_rows`` output into individual rows, repeating each bundle's other columns."""
    if PLANES in bundles.columns:
        return _unpack_bundles(bundles, value_cols)
    narrow_cols = {
        name: narrow_column_name(name)
        for name in value_cols
        if narrow_column_name(name) in bundles.columns
    }
    output_cols = [name for name in bundles.columns if name not in narrow_cols.values()]
    other_cols = [name for name in output_cols if name not in value_cols]
    # arrays_zip pads empty arrays with nulls.
    exploded = bundles.select(
        *other_cols, inline(arrays_zip(*value_cols, *narrow_cols.values()))
    )
    decoded = {
        name: coalesce(name, col(narrow_cols[name]) / scale_factor(name))
        for name in narrow_cols
    }
    return exploded.withColumns(decoded).select(output_cols)


def _unpack_bundles(bundles: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode packed bundles into rows, replacing the byte planes with the decoded measures."""
    measures = [name for name in value_cols if name not in bundles.columns]
    elements = {
        name: get(name, col("_member")) for name in value_cols if name not in measures
    }
    planes_index = bundles.columns.index(PLANES)
    return (
        bundles.withColumn("_member", explode(sequence(lit(0), col(MEMBERS) - 1)))
        .withColumns(elements | unpack_measures(measures, "_member"))
        .select(
            *bundles.columns[:planes_index], *measures, *bundles.columns[planes_index:]
        )
        .drop(*PACKED_COLUMNS)
    )


def bundle_by_time(
    df: DataFrame, bundle_time: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Build packed bundles by ``bundle_time``, which replaces each row's ``timestamp``."""
    offset_micros = unix_micros("timestamp") - unix_micros(bundle_time)
    df = df.withColumns({"timestamp": bundle_time, _OFFSET_MICROS: offset_micros})
    return bundle_rows(df, [_OFFSET_MICROS, *value_cols], lit(True), packed=True)


def unbundle_with_timestamps(
    bundles: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Explode ``bundle_by_time`` output and restore each row's original ``timestamp``."""
    original_ts = timestamp_micros(unix_micros("timestamp") + col(_OFFSET_MICROS))
    return (
        unbundle_rows(bundles, [_OFFSET_MICROS, *value_cols])
        .withColumn("timestamp", original_ts)
        .drop(_OFFSET_MICROS)
    )


def gathered(
    df: DataFrame, keys: Sequence[str], by_range: bool = False, narrow: bool = False
) -> DataFrame:
    """Repartition by ``keys``, collapsing duplicates within each batch into a ``COPIES`` count.

    Downstream aggregations, windows and joins whose keys include these need no further shuffle.
    When most groups have a single row, this outperforms map-side aggregation: a scan task holds one
    Arrow batch instead of all its rows, and keys are shuffled once per bundle. Duplicates from
    different batches remain separate rows. ``by_range`` uses range partitioning, which costs an
    extra scan. If ``narrow``, the measures are shuffled in packed bundles.
    """
    value_cols = [name for name in df.columns if name not in keys]
    bundles = bundle_rows(df, value_cols, lit(True), counted=True, packed=narrow)
    repartition = bundles.repartitionByRange if by_range else bundles.repartition
    return unbundle_rows(repartition(*keys), [*value_cols, COPIES])


def count_values(name: str) -> Column:
    """Count a column's non-null values in ``gathered`` output, weighting each row by ``COPIES``."""
    return F.sum(when(isnotnull(name), col(COPIES)).otherwise(0))
