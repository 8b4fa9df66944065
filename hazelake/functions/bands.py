"""Bucketing of numeric values by ascending thresholds."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import when

from hazelake.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Ascending ``(upper bound, label)`` bands that assign each value to the first matching band.

    Upper bounds are exclusive unless ``inclusive`` is set. Values beyond the last bound are
    labelled ``above`` and nulls ``missing``, so every value gets exactly one label.
    """

    steps: tuple[tuple[float, str], ...]
    above: str
    missing: str
    inclusive: bool = False

    def __post_init__(self) -> None:
        if any(low >= high for (low, _), (high, _) in pairwise(self.steps)):
            raise ValueError("band bounds must rise strictly")

    @property
    def labels(self) -> tuple[str, ...]:
        """All distinct labels, in ascending band order."""
        return tuple(
            dict.fromkeys(
                [*(label for _, label in self.steps), self.above, self.missing]
            )
        )

    def with_missing(self, label: str) -> Self:
        """Return a copy that uses ``label`` for nulls."""
        return replace(self, missing=label)

    def classify(self, value: ColumnOrName) -> Column:
        """Return the label of the band that contains the value."""
        value = as_column(value)
        case_expr = when(value.isNull(), self.missing)
        for bound, label in self.steps:
            case_expr = case_expr.when(
                value <= bound if self.inclusive else value < bound, label
            )
        return case_expr.otherwise(self.above)
