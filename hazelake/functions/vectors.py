"""Arithmetic on arrays of doubles."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    concat,
    flatten,
    from_json,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from hazelake.functions import ColumnOrName
from hazelake.functions.aggregates import alias_columns

_SCAN_CHUNK_SIZE = 64


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal from one JSON string; ``lit`` would make a JVM call per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of a non-empty array."""
    return array_sum(values) / size(values)


def array_moments(values: ColumnOrName) -> Column:
    """Return a struct of summary statistics for an array.

    The fields are ``count``, ``mean``, ``squares`` (sum of squared deviations from the mean) and
    ``varies`` (whether the array is non-constant).
    """
    count = size(values)

    def build_moments(mean: Column) -> Column:
        sum_squares = aggregate(values, lit(0.0), lambda acc, x: acc + (x - mean) ** 2)
        varies = array_min(values) < array_max(values)
        return struct(
            alias_columns(
                {"count": count, "mean": mean, "squares": sum_squares, "varies": varies}
            )
        )

    # Bind the mean as a lambda argument so it is evaluated once rather than per element.
    return transform(array(try_divide(array_sum(values), count)), build_moments)[0]


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def array_scan(
    items: ColumnOrName, step: Callable[[Column, Column], Column], result_type: str
) -> Column:
    """Scan an array with ``step(previous_result, item)`` and return the non-null results.

    The first call receives null as the previous result. Appending copies the whole array, so
    results are buffered in small chunks.
    """
    empty_chunk = array().cast(f"array<{result_type}>")

    def make_state(chunks: Column, buffer: Column) -> Column:
        return struct(chunks.alias("done"), buffer.alias("recent"))

    def merge(acc: Column, item: Column) -> Column:
        chunks, buffer = acc["done"], acc["recent"]
        step_result = array_compact(array(step(try_element_at(buffer, lit(-1)), item)))
        flushed_chunks = concat(chunks, array(F.slice(buffer, 1, _SCAN_CHUNK_SIZE)))
        flushed_state = make_state(
            flushed_chunks, concat(F.slice(buffer, -1, 1), step_result)
        )
        return when(size(buffer) > _SCAN_CHUNK_SIZE, flushed_state).otherwise(
            make_state(chunks, concat(buffer, step_result))
        )

    def finish(acc: Column) -> Column:
        return concat(flatten(acc["done"]), acc["recent"])

    return aggregate(items, make_state(array(empty_chunk), empty_chunk), merge, finish)
