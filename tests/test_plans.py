"""Test the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from debtlens.operators import analytics as questions
from debtlens.operators import cleaning, quality
from debtlens.queries import (
    analytics,
    dashboard,
    deliveries,
    release,
    report,
    research,
    revisions,
    warehouse,
)
from debtlens.session import session_settings
from debtlens.sources.tables import read_star
from debtlens.sources.warehouse import write_partitioned_facts
from tests.comparison import (
    assert_scalable_plans,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    count_table_scans,
    get_plan_operators,
)
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.samples import make_fact_row, write_tables

# The remaining queries have their plans checked in the SQL comparison tests.
QUERIES_WITHOUT_SQL = [
    deliveries.read_export_files,
    deliveries.validate_export_headers,
    deliveries.snake_case_headers,
    deliveries.clean_delivered_files,
    deliveries.compare_deliveries,
    warehouse.query_loaded_database,
    report.report_insights,
    research.approx_value_quantiles,
    research.approx_distinct_reporters,
    research.coverage_adjusted_trend,
    research.cluster_debt_paths,
    research.forecast_next_year,
]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_plan_scales(spark, small_dir, executed_plans, query):
    query(spark, small_dir).toArrow()
    assert_scalable_plans(executed_plans, arrow_allowed=False)


@pytest.mark.usefixtures("cluster_like")
def test_dimension_joins_do_not_force_broadcast(spark, small_dir):
    assert "Broadcast" not in get_query_plan(read_star(spark, small_dir).long_table())
    assert "Broadcast" not in get_query_plan(
        release.enrich_with_metadata(spark, small_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(analytics.total_per_country(spark, small_dir))
    assert "EqualTo(year,2022), EqualTo(indicator_code,DT.DOD.DECT.CD)" in plan
    assert "value_billions_usd" not in plan and "region" not in plan


def test_year_filter_prunes_fact_partitions(spark, small_dir, tmp_path):
    star = read_star(spark, small_dir)
    partitioned_star = star.with_facts(
        write_partitioned_facts(star.facts, str(tmp_path))
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2022",
        get_query_plan(questions.global_total(partitioned_star)),
    )


@pytest.mark.parametrize(
    "query", [research.yearly_change, research.indicator_share_of_total]
)
def test_uniform_and_skewed_inputs_use_same_plan_with_partial_aggregation(
    spark, medium_dir, odd_dir, query
):
    uniform_ops, skewed_ops = (
        re.findall(r"^\(\d+\) (\w+)", get_query_plan(query(spark, data_dir)), re.M)
        for data_dir in (medium_dir, odd_dir)
    )
    assert uniform_ops == skewed_ops
    assert uniform_ops[uniform_ops.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (release.process_debt_release, "debt_wide"),
        (release.clean_debt_panel, "debt_wide"),
        (release.quality_profile, "debt_wide"),
        (revisions.upsert_revisions, "debt_data"),
    ],
)
def test_job_scans_largest_table_once(spark, small_dir, executed_plans, job, table):
    job(spark, small_dir).toArrow()
    assert count_table_scans(table, executed_plans) == 1


def test_skewed_join_key_is_split_across_tasks_in_default_session(spark, tmp_path):
    facts = [
        make_fact_row(i, f"C{i % 900 if i % 3 else 0}", i * 7_919)
        for i in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path, debt_data=facts, countries=[(f"C{i}", "Land") for i in range(900)]
    )
    spark.read.parquet(f"{data_dir}/debt_data.parquet").repartition(12).write.parquet(
        f"{data_dir}/spread"
    )
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    with session_settings(
        session, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = read_star(session, data_dir).with_country(
            session.read.parquet(f"{data_dir}/spread")
        )
        by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "country_code", "task"
        )
        row_counts = [
            row[2]
            for row in collect_rows(
                by_task.agg(F.count("*"), F.sum("debt_value_usd"), F.max("debt_id"))
            )
        ]
    assert sum(row_counts) == 60_000 and max(row_counts) < 20_000 / 3


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 15, Partial" in get_query_plan(
        dashboard.slice_top_countries(spark, small_dir)
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        analytics.highest_countries(spark, small_dir)
    )


def test_report_from_release_aggregates_before_sorting(
    spark, small_dir, executed_plans
):
    release.report_from_release(spark, small_dir).toArrow()
    unpivot_plans = [
        get_plan_operators(plan)
        for plan in executed_plans
        if "posexplode(_cells" in plan
    ]
    sort_plans = [ops for ops in unpivot_plans if "Sort" in ops]
    assert sort_plans and all(
        "HashAggregate" in ops[: ops.index("Sort")] for ops in sort_plans
    )


def test_report_from_release_repartitions_before_deduplicating(
    spark, small_dir, executed_plans
):
    release.report_from_release(spark, small_dir).toArrow()
    (ops,) = (
        get_plan_operators(plan)
        for plan in executed_plans
        if count_table_scans("debt_wide", [plan])
    )
    assert ops.index("Exchange") < ops.index("HashAggregate")


def test_deduplication_partition_count_scales_with_export_size(
    spark, tmp_path, monkeypatch
):
    export_dir = tmp_path / "export 100%"
    spark.range(900, numPartitions=3).selectExpr(
        "nullif(string(id % 3), '0') AS code"
    ).write.parquet(str(export_dir))
    size_bytes = sum(file.stat().st_size for file in export_dir.glob("*.parquet"))
    monkeypatch.setattr(cleaning, "_EXPORT_BYTES_PER_TASK", size_bytes / 19.5)
    wide_df = spark.read.parquet(str(export_dir))
    for df in (
        quality.count_copies(wide_df),
        cleaning.normalize_and_deduplicate(wide_df),
    ):
        assert set(
            re.findall(r"hashpartitioning\(.*, (\d+)\)", get_query_plan(df))
        ) == {"20"}
    assert_same_rows(
        quality.count_copies(wide_df), [(None, 300), ("1", 300), ("2", 300)]
    )
