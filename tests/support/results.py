"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.expected_sql import build_expected_sql


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a data folder's tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def get_expected_result(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL against a data folder and return the result."""
    return run_duckdb_query(data_dir, build_expected_sql(job_name))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples.

    Nulls sort first, and float values are only used to break ties.
    """
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True)
    assert [pair for pair in row_pairs if not _is_close(*pair)][:3] == []


def _sort_key(row: Sequence[Any]) -> tuple:
    non_float_key = [
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(left: Any, right: Any) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False
