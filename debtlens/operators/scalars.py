"""Helpers for using single-row aggregates as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar_columns(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Append the columns of single-row DataFrames to every row. An empty DataFrame contributes nulls.

    Spark evaluates each scalar subquery once and passes it to the tasks as a constant, so no join is needed.
    """
    subqueries = {
        f"_figures_{index}": scalar_df.select(F.struct("*")).scalar()
        for index, scalar_df in enumerate(scalar_dfs)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )
