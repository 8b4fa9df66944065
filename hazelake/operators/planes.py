"""Encode a bundle's measures as byte planes to improve shuffle compression.

Values are stored as scaled 16-bit integers split across two byte arrays, one with a low-byte plane
per measure and the other with a high-byte plane per measure. High bytes rarely change from hour to
hour, but Spark's codec can only exploit that when they are contiguous. Values that cannot be
encoded losslessly fall back to doubles.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, ByteType, DoubleType, IntegerType

from hazelake.feeds import DEFAULT_DECIMALS

MEMBERS, PLANES = "_members", "_planes"
_HIGH_PLANES = "_high_planes"
_UNUSUAL = "_unusual"
_WHOLE = "_whole"

# ``_WHOLE`` is a bitmask of the measures that hold only integers in a bundle and are stored unscaled.
PACKED_COLUMNS = {
    MEMBERS: IntegerType(),
    _WHOLE: IntegerType(),
    _UNUSUAL: ArrayType(DoubleType()),
    _HIGH_PLANES: ArrayType(ByteType()),
    PLANES: ArrayType(ByteType()),
}


def scale_factor(measure: str) -> float:
    """Return the factor that scales a measure to integers at its default decimal precision."""
    return 10.0 ** DEFAULT_DECIMALS[measure]


def make_packer(
    measures: Sequence[str],
) -> Callable[[pa.RecordBatch, np.ndarray], dict[str, pa.Array]]:
    """Return a function that encodes a batch as ``PACKED_COLUMNS``, given its bundle offsets."""
    scales = np.array([[scale_factor(name)] for name in measures])

    def pack(batch: pa.RecordBatch, offsets: np.ndarray) -> dict[str, pa.Array]:
        starts, sizes = offsets[:-1], np.diff(offsets)
        bundle_start = np.repeat(starts, sizes)
        bundle_size = np.repeat(sizes, sizes)

        def to_list_array(
            planes: np.ndarray, null_mask: np.ndarray, bundle_mask: np.ndarray
        ) -> pa.ListArray:
            num_planes = len(planes)
            indices = (
                bundle_start * (num_planes - 1)
                + np.arange(len(bundle_start))
                + np.arange(num_planes)[:, None] * bundle_size
            )
            items = np.empty(planes.size, planes.dtype)
            mask = np.empty(planes.size, bool)
            items[indices], mask[indices] = planes, null_mask
            selected = np.repeat(bundle_mask, sizes * num_planes)
            list_offsets = np.append(0, np.cumsum(sizes * num_planes * bundle_mask))
            return pa.ListArray.from_arrays(
                list_offsets, pa.array(items[selected], mask=mask[selected])
            )

        columns = [batch[name] for name in measures]
        doubles = np.stack([column.fill_null(0.0).to_numpy() for column in columns])
        is_null = np.stack(
            [column.is_null().to_numpy(zero_copy_only=False) for column in columns]
        )
        with np.errstate(invalid="ignore", over="ignore"):
            is_integral = np.logical_and.reduceat(
                doubles == np.rint(doubles), starts, axis=1
            )
            scale = np.repeat(np.where(is_integral, 1.0, scales), sizes, axis=1)
            shorts = np.rint(doubles * scale).astype(np.int16)
        is_exact = (shorts / scale).view(np.int64) == doubles.view(np.int64)
        needs_fallback = ~np.logical_and.reduceat(is_exact.all(axis=0), starts)
        all_bundles = np.ones(len(sizes), bool)
        return {
            MEMBERS: pa.array(sizes, pa.int32()),
            _WHOLE: pa.array((1 << np.arange(len(measures))) @ is_integral, pa.int32()),
            _UNUSUAL: to_list_array(doubles, is_exact, needs_fallback),
            _HIGH_PLANES: to_list_array(
                (shorts >> 8).astype(np.int8), np.zeros_like(is_null), all_bundles
            ),
            PLANES: to_list_array(
                shorts.astype(np.int8), is_null | ~is_exact, all_bundles
            ),
        }

    return pack


def unpack_measures(measures: Sequence[str], index_col: str) -> dict[str, Column]:
    """Return expressions that decode the bundle member at the zero-based index in ``index_col``.

    ``measures`` must match the list passed to ``make_packer``, including its order.

    All arrays share one index to keep the generated code small: the JVM does not JIT-compile
    methods over 8,000 bytes, so they run several times slower.
    """

    def decode_measure(plane: int, name: str) -> Column:
        low, high, fallback = (
            f"get({array}, {plane} * {MEMBERS} + {index_col})"
            for array in (PLANES, _HIGH_PLANES, _UNUSUAL)
        )
        scale = f"if(({_WHOLE} & {1 << plane}) = 0, {scale_factor(name)}D, 1D)"
        decoded = f"(shiftleft(int({high}), 8) | (int({low}) & 255)) / {scale}"
        return expr(f"coalesce({decoded}, {fallback})")

    return {name: decode_measure(plane, name) for plane, name in enumerate(measures)}
