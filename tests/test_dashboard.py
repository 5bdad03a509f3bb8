"""Tests for dashboard filter selections and the refresh job that materializes all of them."""

import pytest
from pyspark.sql import functions as F

from debtlens.operators import dashboard
from debtlens.operators.dashboard import Selection
from debtlens.plans.dashboard_page import build_dashboard_page
from debtlens.plans.dashboard_refresh import refresh_from_long_table, refresh_from_star
from debtlens.queries import dashboard as queries
from debtlens.queries import dashboard_sql
from debtlens.sources.tables import read_star
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import make_fact_row, make_star_from_facts, write_tables


@pytest.fixture
def star(spark):
    facts = [
        make_fact_row(debt_id, code, billions * 10**9)
        for debt_id, (code, billions) in enumerate(zip("ABCD", (1, 2, 4, 10)))
    ]
    facts += [
        make_fact_row(10, "A", 3, indicator="S1"),
        make_fact_row(11, "A", 7 * 10**9, year=2023),
        make_fact_row(12, "D", 10**9, year=2010),
    ]
    return make_star_from_facts(spark, facts, {"D": None})


def test_measure_filter_affects_only_indicator_count(star):
    def collect_kpis(**filters):
        return collect_rows(
            dashboard.compute_kpis(
                star.country_debt(), star.long_table(), Selection(**filters)
            )
        )

    assert collect_kpis() == [(17 * 10**9, 4, 2, 3e9, "$17.0B", "4", "2", "$3.0B")]
    assert collect_kpis(measure="other") == [
        (17 * 10**9, 4, 1, 3e9, "$17.0B", "4", "1", "$3.0B")
    ]
    assert collect_kpis(region="Unknown") == [
        (10 * 10**9, 1, 1, 1e10, "$10.0B", "1", "1", "$10.0B")
    ]
    assert collect_kpis(year=1999) == [(0, 0, 0, None, "$0.0B", "0", "0", None)]


def test_region_and_measure_filters_are_optional(star):
    def collect_debt_ids(**filters):
        return {
            row.debt_id
            for row in dashboard.filter_observations(
                star.long_table(), Selection(**filters)
            ).collect()
        }

    assert collect_debt_ids() == {0, 1, 2, 3, 10}
    assert collect_debt_ids(region="North") == {0, 1, 2, 10}
    assert collect_debt_ids(region="North", measure="total") == {0, 1, 2}


@pytest.mark.parametrize(("preferred", "default"), [(2022, "2022"), (2015, "2023")])
def test_default_year_falls_back_to_latest(star, preferred, default):
    default_options = dashboard.filter_options(star.long_table(), preferred).filter(
        "is_default"
    )
    defaults_by_facet = dict(
        collect_rows(default_options.select("facet", "option_value"))
    )
    assert defaults_by_facet == {
        "year": default,
        "region": "All",
        "measure_type": "All",
    }


def test_explicit_countries_override_default_trend_countries(star):
    def get_trends(selection, countries):
        return dashboard.country_trends(
            star.country_debt(), selection, countries
        ).select("country_name", "year")

    assert_same_rows(
        get_trends(Selection(), ["D", "D", "Nobody"]), [("D", 2010), ("D", 2022)]
    )
    assert_same_rows(
        get_trends(Selection(1999, "North"), ["A", "D"]), [("A", 2022), ("A", 2023)]
    )
    assert get_trends(None, ["B"]).count() == 3 * 2
    assert get_trends(Selection(), []).isEmpty()
    assert get_trends(None, []).isEmpty()


@pytest.mark.parametrize("region", ["All", "Unknown"])
def test_single_selection_matches_filtered_full_result(spark, odd_dir, region):
    star = read_star(spark, odd_dir)
    country_debt = star.country_debt()
    cube = dashboard.build_cube_from_star(star)
    selection = Selection(2021, region, "debt_stock")
    cases = [
        (dashboard.top_countries, country_debt, "year = 2021"),
        (
            dashboard.top_indicators,
            cube,
            "year = 2021 AND selected_measure = 'debt_stock'",
        ),
        (dashboard.country_trends, country_debt, "selected_year = 2021"),
        (dashboard.trend_country_options, country_debt, "true"),
    ]
    for build_panel, input_df, condition in cases:
        expected = collect_rows(
            build_panel(input_df)
            .filter(condition)
            .filter(F.col("selected_region") == region)
        )
        assert expected
        assert_same_rows(build_panel(input_df, selection), expected)


@pytest.mark.parametrize(
    "refresh",
    [
        refresh_from_star,
        lambda star, output_dir: refresh_from_long_table(star.long_table(), output_dir),
    ],
    ids=["star", "long table"],
)
def test_refresh_writes_all_panels_and_overwrites_previous_output(
    spark, odd_dir, small_dir, tmp_path, refresh
):
    refresh(read_star(spark, odd_dir), str(tmp_path))
    panels = refresh(read_star(spark, small_dir), str(tmp_path))
    reference_queries = {
        "kpis": dashboard_sql.REFRESH_DASHBOARD,
        "filter_options": dashboard_sql.FILTER_OPTIONS,
        "top_countries": dashboard_sql.SLICE_TOP_COUNTRIES,
        "top_indicators": dashboard_sql.SLICE_TOP_INDICATORS,
        "trend_country_options": dashboard_sql.TREND_COUNTRY_OPTIONS,
        "country_trends": dashboard_sql.COUNTRY_TRENDS,
        "region_totals": dashboard_sql.SLICE_REGION_TOTALS,
    }
    for name, sql in reference_queries.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")), sql, small_dir
        )
    assert_matches_sql(
        panels["detail"].filter("year = 2022"), dashboard_sql.SLICE_DETAIL, small_dir
    )


def test_refresh_raises_when_input_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Cannot find the table debt_data"):
        queries.refresh_dashboard(spark, str(tmp_path))


def test_page_matches_hand_computed_values(star):
    page = build_dashboard_page(
        star, 2022, "North", "other", trend_countries=["A", "D"]
    )
    expected_kpis = dict(
        total_external_debt_usd=7e9,
        country_count=3.0,
        indicator_count=1.0,
        median_country_debt_usd=2e9,
    )
    debt_by_country = {"C": 4e9, "B": 2e9, "A": 1e9}
    assert_same_rows(
        page,
        [
            *(
                ("kpis", None, name, None, 2022, value)
                for name, value in expected_kpis.items()
            ),
            *(
                ("top_countries", rank, name, "North", 2022, debt_by_country[name])
                for rank, name in enumerate(debt_by_country, 1)
            ),
            *(
                ("detail", None, name, "North", 2022, value)
                for name, value in debt_by_country.items()
            ),
            *(
                ("trend_options", None, name, None, 2022, None)
                for name in debt_by_country
            ),
            ("top_indicators", 1, "S1", "other", 2022, 3.0),
            ("regions", None, "North", None, 2022, 7e9),
            ("trend", None, "A", None, 2022, 1.0),
            ("trend", None, "A", None, 2023, 7.0),
        ],
    )


def test_page_defaults_to_latest_year_when_reporting_year_is_missing(star):
    page = build_dashboard_page(star.with_facts(star.facts.filter("year != 2022")))
    assert collect_rows(page.filter("panel = 'detail'")) == [
        ("detail", None, "A", "North", 2023, 7e9)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.slice_top_countries,
        queries.slice_top_indicators,
        queries.trend_country_options,
        queries.default_trend_countries,
        queries.country_trends,
        queries.slice_region_totals,
    ],
)
def test_panel_queries_filter_by_selection(spark, odd_dir, query):
    selections = Selection(2021, "North"), None
    filtered_df, unfiltered_df = (
        query(spark, odd_dir, selection).drop("share_pct") for selection in selections
    )
    assert set() < set(collect_rows(filtered_df)) < set(collect_rows(unfiltered_df))


def test_slice_and_refresh_kpis_require_total_debt_indicator(spark, tmp_path):
    facts = [make_fact_row(1, "A", 5), make_fact_row(2, "A", 1, indicator="S1")]
    data_dir = write_tables(
        tmp_path,
        debt_data=facts,
        countries=[("A", "Land")],
        indicators=[("S1", "Other")],
    )
    refreshed_kpis = queries.refresh_dashboard(spark, data_dir).filter("region = 'All'")
    assert (
        queries.slice_kpis(spark, data_dir).first()[:4]
        == refreshed_kpis.first()[3:]
        == (0, 0, 1, None)
    )
