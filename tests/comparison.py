"""Helpers for comparing results regardless of row order and for running a plan's SQL statement in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.plans.catalog import sql_definitions
from riskloom.sources.schemas import TABLE_SCHEMAS

STATEMENTS = sql_definitions()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error cannot misalign the rows being compared."""
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def to_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    if mismatches or len(actual) != len(expected):
        raise AssertionError(
            f"Got {len(actual)} rows for {len(expected)}. First differences: {mismatches[:2]}"
        )


def assert_matches_sql(result_df: DataFrame, plan_name: str, data_dir: str) -> None:
    """Assert that a plan's result has the same column names, types and rows as its SQL statement returns."""
    expected = run_sql(STATEMENTS[plan_name], data_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(result_df, expected)
