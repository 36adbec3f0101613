"""Helpers for order-independent row comparison and for querying datasets with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.sources.datasets import DATASETS, dataset_path


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir`` and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = dataset_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(files).to_view(name)
        return connection.sql(sql).to_arrow_table()


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan as a string, since capturing ``explain`` output is not thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    row_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return row_count


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Build a key that compares non-floats before floats, so rounding rarely affects row order."""
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_mask = [type(value) is float for value in row]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return float_mask, exact_values, rounded_floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as unordered multisets, comparing floats with a relative tolerance."""

    def normalize_rows(result) -> list[tuple]:
        rows = (
            tuple(float(v) if isinstance(v, float) else v for v in row)
            for row in collect_rows(result)
        )
        return sorted(rows, key=_sort_key)

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_column(df: DataFrame, col_name: str, order_by: str | None = None) -> list:
    """Collect a column as a list, sorted by ``order_by`` (the column itself by default)."""
    return df.orderBy(order_by or col_name).select(col_name).toArrow()[0].to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    """Return the DataFrame's only row as a dict, raising unless there is exactly one."""
    (row,) = df.toArrow().to_pylist()
    return row
