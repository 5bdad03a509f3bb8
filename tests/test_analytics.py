"""Tests for tie-breaking, boundary values and parameters in the standard analytics queries."""

from decimal import Decimal

from debtlens.operators import analytics
from tests.comparison import collect_rows
from tests.samples import (
    make_star_from_amounts,
    make_fact_row,
    make_df,
    make_star_from_facts,
)


def collect_column(df, column_name):
    return [value for (value,) in collect_rows(df.select(column_name))]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    star = make_star_from_amounts(spark, 9, 8, 7, 7, 6)
    assert collect_column(analytics.rank_countries(star), "debt_rank") == [
        1,
        2,
        3,
        3,
        5,
    ]
    assert collect_column(
        analytics.top_countries_per_indicator(star), "indicator_rank"
    ) == [1, 2, 3, 3]


def test_top_k_breaks_ties_by_lowest_id(spark):
    star = make_star_from_amounts(spark, 1, 5, 5, 5, 1)
    assert collect_column(analytics.highest_countries(star, k=2), "country_name") == [
        "B",
        "C",
    ]
    assert collect_column(analytics.lowest_country(star), "country_name") == ["A"]


def test_thresholds_are_exclusive_and_category_bounds_inclusive(spark):
    star = make_star_from_amounts(
        spark, 10**11, "99999999999.9999", 10**10, "1000000000.0001", 10**9
    )
    assert collect_column(analytics.records_above_threshold(star), "country_name") == [
        "A",
        "B",
        "C",
        "D",
    ]
    categories = collect_column(analytics.debt_categories(star), "debt_category")
    assert categories == [
        "High Debt",
        "Medium Debt",
        "Medium Debt",
        "Low Debt",
        "Low Debt",
    ]


def test_major_contributors_are_filtered_before_rounding(spark):
    star = make_star_from_amounts(spark, 5_000_000, 5_000_004, 89_999_996)
    assert collect_rows(analytics.major_contributors(star)) == [
        ("C", 89_999_996, 90),
        ("B", 5_000_004, 5),
    ]


def test_shares_are_null_when_total_is_zero(spark):
    star = make_star_from_amounts(spark, 5, -5)
    assert collect_column(
        analytics.country_shares(star), "percentage_contribution"
    ) == [None, None]
    assert analytics.major_contributors(star).isEmpty()


def test_mean_comparison_is_exact_beyond_double_precision(spark):
    star = make_star_from_amounts(
        spark, "1000000000000000.0001", "1000000000000000.0002", "1000000000000000.0003"
    )
    assert collect_column(analytics.countries_above_average(star), "country_name") == [
        "C"
    ]


def test_overall_mean_is_weighted_by_row_count(spark):
    amounts = [("big", 100), ("fair", 30), *[("small", 1)] * 8]
    star = make_star_from_facts(
        spark,
        [
            make_fact_row(debt_id, "A", amount, indicator=code)
            for debt_id, (code, amount) in enumerate(amounts)
        ],
    )
    assert collect_column(
        analytics.indicators_above_average(star), "indicator_name"
    ) == ["big", "fair"]


def test_dominant_indicator_breaks_ties_by_lowest_code(spark):
    star = make_star_from_facts(
        spark,
        [
            make_fact_row(1, "A", 5, indicator="b"),
            make_fact_row(2, "A", 5, indicator="a"),
            make_fact_row(3, "A", -9),
        ],
    )
    assert collect_rows(analytics.dominant_indicator(star)) == [("A", "a", 5)]


def test_first_records_excludes_orphan_facts_from_limit(spark):
    matched_facts = [make_fact_row(debt_id, "A", 1) for debt_id in (7, 5_000, 6_000)]
    orphan_facts = [make_fact_row(debt_id, "NOBODY", 1) for debt_id in range(10, 1_000)]
    star = make_star_from_facts(spark, matched_facts).with_facts(
        make_df(spark, "debt_data", matched_facts + orphan_facts)
    )
    assert collect_column(analytics.first_records(star, k=2), "debt_id") == [7, 5_000]


def test_top_countries_view_is_replaced_and_named_by_year(spark):
    analytics.top_countries_view(make_star_from_amounts(spark, 1))
    analytics.top_countries_view(make_star_from_amounts(spark, 2 * 10**9))
    assert collect_rows(spark.table("v_top_10_countries_external_debt_2022")) == [
        ("A", "North", 2 * 10**9, Decimal(2))
    ]
    analytics.top_countries_view(make_star_from_amounts(spark, 1), year=1999, k=3)
    assert spark.table("v_top_3_countries_external_debt_1999").isEmpty()


def test_year_without_facts_returns_empty_total_and_null_statistics(spark):
    star = make_star_from_amounts(spark, 1)
    assert analytics.global_total(star, 1999).isEmpty()
    assert collect_rows(analytics.value_statistics(star, 1999)) == [(None, None, None)]
