"""Test merging revisions into the fact table."""

from datetime import timedelta

import pytest

from debtlens import cli
from debtlens.operators.revisions import apply_revisions
from debtlens.plans.revision_merge import (
    MERGED_FACTS_FILE,
    REJECTED_REVISIONS_FILE,
    merge_revisions,
)
from debtlens.queries.revisions import stream_region_totals
from debtlens.sources.tables import read_revisions, read_star
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    make_fact_row,
    make_df,
    make_revision_row,
    make_star_from_facts,
)

COMPARED_COLUMNS = ["debt_id", "country_code", "year", "debt_value_usd", "revision_id"]


def test_merge_applies_updates_inserts_and_deletes(spark, tmp_path):
    facts = [
        make_fact_row(4, "A", 1),
        make_fact_row(2, "A", 2),
        make_fact_row(5, "B", 3),
        make_fact_row(6, "B", 3),
        make_fact_row(7, "C", 4),
        make_fact_row(9, "C", 4),
    ]
    revisions = [
        make_revision_row(1, "A", 10, hour=5),
        make_revision_row(2, "A", 20, hour=5),
        make_revision_row(3, "A", 30, hour=1, delay=timedelta(days=9)),
        make_revision_row(4, "C", None),
        make_revision_row(5, "B", 50, year=2023),
        make_revision_row(6, "A", None, year=2023),
        *[make_revision_row(7, "NOBODY", 70)] * 2,
        make_revision_row(8, "A", 80, indicator="NOTHING"),
    ]
    merged_df = merge_revisions(
        make_star_from_facts(spark, facts),
        make_df(spark, "debt_revisions", revisions),
        str(tmp_path),
    )
    assert_same_rows(
        merged_df.select(*COMPARED_COLUMNS),
        [
            (2, "A", 2022, 20, 2),
            (5, "B", 2022, 3, None),
            (6, "B", 2022, 3, None),
            (10, "B", 2023, 50, 5),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / REJECTED_REVISIONS_FILE))
    flags_df = rejected_df.select("revision_id", "unknown_country", "unknown_indicator")
    assert_same_rows(flags_df, [(7, True, False), (8, False, True)])


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    star = read_star(spark, odd_dir)
    revisions_df = read_revisions(spark, odd_dir)
    first_run_rows = collect_rows(merge_revisions(star, revisions_df, str(tmp_path)))
    rerun_df = merge_revisions(star, revisions_df.repartition(5), str(tmp_path))
    assert_same_rows(rerun_df, first_run_rows)
    assert_same_rows(
        apply_revisions(star.with_facts(rerun_df), revisions_df), first_run_rows
    )


def test_incremental_merge_ignores_stale_late_arriving_revisions(spark, tmp_path):
    star = make_star_from_facts(
        spark,
        [make_fact_row(1, "A", 1), make_fact_row(2, "B", 2), make_fact_row(3, "C", 3)],
    )
    first_dir = str(tmp_path / "first")
    initial_revisions = [
        make_revision_row(4, "A", 200, hour=5),
        make_revision_row(5, "B", None, hour=5),
        make_revision_row(6, "C", 30, hour=5),
    ]
    late_df = make_df(
        spark,
        "debt_revisions",
        [
            make_revision_row(7, "A", 100),
            make_revision_row(8, "B", 100),
            make_revision_row(9, "C", 40, hour=6),
        ],
    )
    first_merge_df = merge_revisions(
        star, make_df(spark, "debt_revisions", initial_revisions), first_dir
    )
    second_merge_df = merge_revisions(
        star, late_df, str(tmp_path / "second"), previous_dir=first_dir
    )
    assert_same_rows(
        second_merge_df.select(*COMPARED_COLUMNS),
        [(1, "A", 2022, 200, 4), (3, "C", 2022, 40, 9)],
    )
    assert (tmp_path / "second" / MERGED_FACTS_FILE / "year=2022").is_dir()
    with pytest.raises(ValueError, match="not among the revisions given"):
        apply_revisions(star.with_facts(first_merge_df), late_df)
    with pytest.raises(ValueError, match="another folder"):
        merge_revisions(star, late_df, first_dir, previous_dir=first_dir)


def test_inserts_get_unique_ids_when_max_bigint_is_in_use(spark):
    existing_ids = [-(2**63), 0, 2**63 - 1]
    star = make_star_from_facts(
        spark, [make_fact_row(debt_id, "A", 1) for debt_id in existing_ids]
    )
    revisions_df = make_df(
        spark,
        "debt_revisions",
        [make_revision_row(year, "A", 1, year=year) for year in (2001, 2002)],
    )
    ids = [row.debt_id for row in apply_revisions(star, revisions_df).collect()]
    assert len(set(ids)) == 5 and set(existing_ids) < set(ids)


def test_dashboard_on_merged_facts_matches_streaming_totals(spark, small_dir, tmp_path):
    cli.main(["merge", small_dir, str(tmp_path)])
    cli.main(
        [
            "dashboard",
            small_dir,
            str(tmp_path),
            "--facts",
            str(tmp_path / MERGED_FACTS_FILE),
        ]
    )
    columns = ["year", "region", "debt_value_usd"]
    region_totals_df = spark.read.parquet(str(tmp_path / "region_totals.parquet"))
    assert_same_rows(
        region_totals_df.select(*columns),
        collect_rows(stream_region_totals(spark, small_dir).select(*columns)),
    )
