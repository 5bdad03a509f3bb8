"""Compare every exact query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from debtlens.queries import (
    analytics,
    analytics_sql,
    dashboard,
    dashboard_sql,
    release,
    release_sql,
    report,
    report_sql,
    research,
    research_sql,
    revisions,
    revisions_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparison import assert_matches_sql, assert_scalable_plans

MODULES = [
    (release, release_sql),
    (warehouse, warehouse_sql),
    (analytics, analytics_sql),
    (dashboard, dashboard_sql),
    (report, report_sql),
    (research, research_sql),
    (revisions, revisions_sql),
]
CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]

# Sort columns for each query that returns an ordered result.
SORTED_BY = {
    "build_country_dimension": ["country_name"],
    "build_indicator_dimension": ["indicator_name"],
    "distinct_country_names": ["country_name"],
    "distinct_indicator_names": ["indicator_name"],
    "first_records": ["debt_id"],
    "records_per_country": ["record_count", "country_name"],
    "records_above_threshold": ["debt_value_usd"],
    "total_per_country": ["total_external_debt_usd"],
    "highest_countries": ["total_external_debt_usd", "country_name"],
    "average_per_country": ["average_external_debt_usd"],
    "total_per_indicator": ["total_value_usd"],
    "top_indicators": ["total_value_usd", "indicator_name"],
    "total_per_country_indicator": ["country_name", "total_value_usd"],
    "indicators_per_country": ["indicator_count", "country_name"],
    "countries_above_average": ["total_external_debt_usd"],
    "rank_countries": ["debt_rank"],
    "country_shares": ["percentage_contribution"],
    "major_contributors": ["percentage_contribution"],
    "top_countries_per_indicator": ["indicator_name", "indicator_rank"],
    "range_per_country": ["debt_range_usd"],
    "top_countries_view": ["total_external_debt_usd", "country_name"],
    "debt_categories": ["total_external_debt_usd"],
    "cumulative_per_country": ["country_name", "year"],
    "indicators_above_average": ["indicator_average_usd"],
    "dominant_indicator": ["dominant_indicator_value_usd"],
    "slice_detail": ["debt_value_usd"],
    "trend_country_options": ["selected_region", "country_name"],
    "default_trend_countries": ["selected_year", "selected_region", "country_name"],
    "slice_region_totals": ["year", "debt_value_usd"],
    "top_countries": ["debt_value_usd", "country_code"],
    "indicator_totals": ["debt_value_usd", "series_code"],
    "region_totals": ["debt_value_usd", "region"],
    "global_trend": ["year"],
    "key_metrics": ["position"],
    "country_league_table": ["position"],
    "region_table": ["position"],
    "indicator_table": ["position"],
}


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql_and_plan_scales(spark, any_dir, executed_plans, query, sql):
    result_df = query(spark, any_dir)
    assert_matches_sql(result_df, sql, any_dir, SORTED_BY.get(query.__name__, ()))
    assert_scalable_plans(
        executed_plans, arrow_allowed=query is research.indicator_correlations
    )


def test_finding_values_match_sql_and_appear_in_text(spark, any_dir):
    findings_df = report.report_insights(spark, any_dir)
    assert_matches_sql(
        findings_df.drop("finding"), report_sql.FINDING_FIGURES, any_dir, ["position"]
    )
    for _, *values, sentence in findings_df.collect():
        assert all(value in sentence for value in values if value is not None)
