"""Validate staged string data against the star schema's constraints, which Parquet doesn't enforce."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from debtlens.datasets import StagedLoad
from debtlens.functions.numbers import parse_decimal, parse_integer
from debtlens.schemas import OBSERVATION_KEY, TEXT, ColumnSpec, TableSpec
from debtlens.sources.storage import materialize

LOADED = "loaded"


def cast_to_declared_type(column: ColumnSpec) -> Column:
    """Cast a staged column to its declared type, returning null for invalid or out-of-range numbers."""
    text = F.col(column.name)
    if column.data_type == TEXT:
        return text
    parse = (
        parse_decimal if isinstance(column.data_type, DecimalType) else parse_integer
    )
    return parse(text, column.data_type)


def _domain_violations(table: TableSpec) -> dict[str, Column]:
    """Return a violation predicate for each column with a maximum length or a numeric type."""
    violations = {}
    for column in table.columns:
        if column.max_length:
            violations[column.name] = F.length(column.name) > column.max_length
        elif column.data_type != TEXT:
            violations[column.name] = F.isnotnull(column.name) & F.isnull(
                cast_to_declared_type(column)
            )
    return violations


def _null_violations(table: TableSpec) -> dict[str, Column]:
    return {
        column.name: F.isnull(column.name)
        for column in table.columns
        if column.required
    }


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _count_violations(
    df: DataFrame, table: TableSpec, violations: Mapping[str, Column], count_col: str
) -> DataFrame:
    """Count violations in a single pass over the table, returning one row per checked column."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(predicate).alias(column)
            for column, predicate in violations.items()
        ),
    )
    by_column = counts.unpivot("row_count", list(violations), "column_name", count_col)
    return by_column.select(
        F.lit(table.staged_name).alias("table_name"),
        "column_name",
        count_col,
        "row_count",
    )


def count_nulls(staged: StagedLoad) -> DataFrame:
    """Count nulls per required column. Empty strings don't count as null."""
    return _union(
        _count_violations(df, table, _null_violations(table), "null_count")
        for table, df in staged.tables()
    )


def count_domain_violations(staged: StagedLoad) -> DataFrame:
    """Count the values in each column that exceed its maximum length or can't be cast to its numeric type."""
    return _union(
        _count_violations(df, table, _domain_violations(table), "violation_count")
        for table, df in staged.tables()
    ).drop("row_count")


def find_duplicate_keys(staged: StagedLoad) -> DataFrame:
    """Find duplicate primary keys. Ids that parse as numbers are compared numerically."""
    keys = _union(
        df.dropna(subset=table.key.name).select(
            F.lit(table.staged_name).alias("table_name"),
            F.coalesce(
                cast_to_declared_type(table.key).cast("string"), table.key.name
            ).alias("key_value"),
        )
        for table, df in staged.tables()
    )
    return (
        keys.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_codes(staged: StagedLoad) -> DataFrame:
    """Find foreign keys in the facts with no matching dimension row. Facts are aggregated before the join."""

    def find_unmatched_codes(key: str, dimension: DataFrame) -> DataFrame:
        code_counts = (
            staged.facts.dropna(subset=key)
            .groupBy(key)
            .agg(F.count("*").alias("row_count"))
        )
        unmatched = code_counts.join(dimension.select(key).distinct(), key, "left_anti")
        return unmatched.select(
            F.lit(key).alias("column_name"),
            F.col(key).alias("missing_code"),
            "row_count",
        )

    return _union(
        find_unmatched_codes(table.key.name, df) for table, df in staged.dimensions()
    )


def find_duplicate_observations(facts: DataFrame) -> DataFrame:
    """Find duplicate observations, which inflate totals and aren't prevented by any key constraint.

    Key hashes are counted first, so the full aggregation runs only on candidate duplicates.
    """
    key_hash = F.xxhash64(*OBSERVATION_KEY)
    candidates = materialize(
        facts.groupBy(key_hash.alias("suspect"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    per_observation = (
        facts.join(candidates, key_hash == F.col("suspect"), "left_semi")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("debt_value_usd").alias("distinct_values"),
            F.min("debt_value_usd").alias("minimum_usd"),
            F.max("debt_value_usd").alias("maximum_usd"),
            F.min("debt_id").alias("first_debt_id"),
        )
    )
    return per_observation.filter("row_count > 1")


def with_load_outcome(
    df: DataFrame, table: TableSpec, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add an ``outcome`` column with each staged row's first constraint violation, or ``loaded`` if it is valid.

    Checks apply in order: ``missing``, ``domain``, ``duplicate`` and ``orphan``. If several rows that
    pass the first two checks share a key, all of them are rejected as duplicates. ``parents`` maps
    each foreign-key column to the loaded dimension it references.
    """
    is_missing = reduce(operator.or_, _null_violations(table).values())
    is_invalid = reduce(operator.or_, _domain_violations(table).values())
    checked = df.withColumns(
        {
            "_flaw": F.when(is_missing, "missing").when(is_invalid, "domain"),
            "_key": cast_to_declared_type(table.key),
        }
    )
    key_counts = (
        checked.filter(F.isnull("_flaw"))
        .groupBy("_key")
        .agg(F.count("*").alias("_copies"))
    )
    joined = checked.join(materialize(key_counts.filter("_copies > 1")), "_key", "left")
    outcome = F.when(F.isnotnull("_copies"), "duplicate")
    for key, parent in (parents or {}).items():
        joined = joined.join(
            parent.select(key, F.lit(True).alias(f"_has_{key}")), key, "left"
        )
        outcome = outcome.when(F.isnull(f"_has_{key}"), "orphan")
    return joined.select(
        *table.names, F.coalesce("_flaw", outcome.otherwise(LOADED)).alias("outcome")
    )


def select_valid_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows that passed all constraint checks, cast to their declared types."""
    return df.filter(F.col("outcome") == LOADED).select(
        *(cast_to_declared_type(c).alias(c.name) for c in table.columns)
    )
