"""Helpers for comparing Spark results with DuckDB or Python rows, and for inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(map(_normalize_timestamp, column.to_pylist()) for column in table.columns)
        )
    )


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_values, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: Path | str, sorted_by: Sequence[str] = ()
) -> None:
    """Assert that columns and rows match the DuckDB result, including the order of the ``sorted_by`` values."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, collect_rows(expected))
    for name in sorted_by:
        assert all(
            map(_values_match, actual[name].to_pylist(), expected[name].to_pylist())
        ), f"not sorted by {name}"


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` plan. Capturing stdout would interleave the plans of concurrent actions."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def assert_scalable_plans(plans: Sequence[str], arrow_allowed: bool = True) -> None:
    """Reject cross joins, Python or pandas UDFs and unpartitioned windows; optionally reject Arrow operators too."""
    assert plans
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
        )
        assert arrow_allowed or "InArrow" not in plan
        for first_argument in re.findall(r"windowspecdefinition\(([^,]*),", plan):
            assert not re.search(" ASC | DESC |specifiedwindowframe", first_argument)


def count_table_scans(table_name: str, plans: Iterable[str]) -> int:
    """Count the scans of a Parquet table across the given plans."""
    return sum(
        len(re.findall(rf"Location: .*/{table_name}\.parquet\]", plan))
        for plan in plans
    )
