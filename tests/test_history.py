"""Tests for pivoting facts that are partitioned by year."""

from pyspark.sql import functions as F

from debtlens.operators import history
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    get_plan_operators,
)


def facts_by_year(spark):
    columns = (
        "string(id % 2000) AS country_code",
        "2010 + id DIV 2000 AS year",
        "decimal(id) AS debt_value_usd",
    )
    return spark.range(0, 6_000, numPartitions=3).selectExpr(*columns)


def test_pivot_shuffles_once_before_aggregating(spark):
    facts = facts_by_year(spark)
    pivoted_df = history.amounts_by_year(
        facts.union(facts.filter("year = 2012")), ["country_code"], range(2011, 2014)
    )
    operators = get_plan_operators(get_query_plan(pivoted_df))
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("HashAggregate")
    assert_same_rows(
        pivoted_df, [(str(i), i + 2_000, 2 * (i + 4_000), None) for i in range(2_000)]
    )


def test_pivot_partition_count_scales_with_fact_count(spark, monkeypatch):
    monkeypatch.setattr(history, "_FACTS_PER_TASK", 100)
    pivoted_df = history.amounts_by_year(
        facts_by_year(spark), ["country_code"], range(2010, 2013)
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(
            pivoted_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 2_000
        and len(partition_sizes) >= 60
        and max(partition_sizes) < 100
    )
