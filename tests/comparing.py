"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazelake.queries import with_shared_relations


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                file_glob = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_glob)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def select(data_dir: Path | str, query: str):
    """Query the shared relations, such as ``valid_air``, and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_relations(query)).to_pandas()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = _sort_table(to_arrow_table(df.select(*columns) if columns else df))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_table(table: pa.Table) -> pa.Table:
    # Sort by doubles last, after rounding. The offset keeps short decimals off rounding boundaries.
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pc.round(pc.multiply(pc.add(column, np.pi * 1e-7), 1e5))
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        exact_keys + rounded_keys,
        names=[str(index) for index in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order; doubles may differ by 1e-9."""
    actual, expected = _sort_table(to_arrow_table(actual)), _sort_table(
        to_arrow_table(expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            actual_col, expected_col = (
                column.drop_null().to_numpy() for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: got {rows[0]}, wanted {rows[1]}")
