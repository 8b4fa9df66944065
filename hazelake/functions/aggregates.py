"""Aggregate expressions shared across reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count_if, greatest, lit, when

from hazelake.functions import ColumnOrName, as_column

_RANGE_STATISTICS = {"avg": avg, "max": F.max, "min": F.min}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def avg_max_min_names(*measures: str) -> list[str]:
    """Return the output column names of ``avg_max_min_aggs``."""
    return [
        f"{prefix}_{measure}" for measure in measures for prefix in _RANGE_STATISTICS
    ]


def avg_max_min_aggs(*measures: str) -> dict[str, Column]:
    """Build the ``avg_<m>``, ``max_<m>`` and ``min_<m>`` aggregates for each measure."""
    return {
        f"{prefix}_{measure}": agg_func(measure)
        for measure in measures
        for prefix, agg_func in _RANGE_STATISTICS.items()
    }


def aqi_summary_aggs(avg_alias: str) -> list[Column]:
    """Build the ``readings`` count, average AQI (as ``avg_alias``), ``max_aqi`` and ``min_aqi``."""
    return [
        F.count("*").alias("readings"),
        avg("aqi").alias(avg_alias),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
    ]


def most_frequent(label_col: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the most frequent of the given labels in a group, breaking ties alphabetically.

    One counter per label keeps the aggregation in Spark's fixed-width hash map. ``mode`` would keep
    an object per group and fall back to sort-based aggregation once a task has seen 128 groups.
    """
    counts = {name: count_if(as_column(label_col) == name) for name in sorted(labels)}
    max_count = greatest(*counts.values(), lit(1))
    return coalesce(*(when(count == max_count, name) for name, count in counts.items()))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows in a group that match the condition; 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0))
