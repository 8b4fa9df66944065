"""Rounding and weighted scores."""

from collections.abc import Iterable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, signum, when

from hazelake.functions import ColumnOrName, as_column

# Decimals with up to this many significant digits round-trip through a double.
_EXACT_DIGITS = 15


class ScoreTerm(NamedTuple):
    """A weighted score input. A value equal to ``full_scale`` contributes the full ``weight``."""

    column: str
    full_scale: float
    weight: float

    def share(self) -> Column:
        """Return this term's weighted contribution to a score on a 0-1 scale."""
        return col(self.column) / self.full_scale * self.weight


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, from left to right; null if any value is null."""
    return reduce(add, map(as_column, columns))


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round a double exactly like Spark's ``round``, without allocating a BigDecimal per row.

    ``round`` uses the shortest decimal representation, so 1.005 rounds to 1.01. That representation
    reaches a midpoint if and only if the value is at least the double nearest to the midpoint,
    which a single division yields. Values too large for this to hold fall back to ``round``.
    """
    value = as_column(value)
    scale = float(10**decimals)
    abs_value = F.abs(value)
    scaled_floor = floor(abs_value * scale)
    scaled_rounded = scaled_floor + (abs_value >= (scaled_floor + 0.5) / scale).cast(
        "long"
    )
    scaled_signed = scaled_rounded * signum(value).cast("long")
    fits_precision = abs_value < 10.0 ** (_EXACT_DIGITS - decimals - 1)
    return when(fits_precision, scaled_signed / scale).otherwise(
        F.round(value, decimals)
    )


def weighted_score(terms: Iterable[ScoreTerm]) -> Column:
    """Sum the weighted terms on a 100-point scale, without clamping; null if any input is null."""
    return sum_columns(term.share() for term in terms) * 100
