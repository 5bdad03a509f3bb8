"""Dashboard queries on the star schema.

Queries that cover every filter combination compute only the requested one when given a ``selection``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import ALL, REPORTING_YEAR
from debtlens.operators import dashboard
from debtlens.operators.dashboard import Selection
from debtlens.plans.dashboard_page import build_dashboard_page
from debtlens.plans.dashboard_refresh import refresh_from_star
from debtlens.sources.storage import new_temp_path
from debtlens.sources.tables import read_star

# Filters for the dashboard's default view and its featured drill-down.
OPENING_SELECTION = Selection()
FEATURED_SELECTION = Selection(region="Amber Coast & Isles", measure="debt_stock")


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all panels for every selection and return the KPIs per selection."""
    return refresh_from_star(
        read_star(spark, data_dir), output_dir or new_temp_path(spark, "dashboard")
    )["kpis"]


def answer_dashboard_selection(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    region: str = ALL,
    measure: str = ALL,
    trend_countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full page for one selection, with one row per panel entry. Omitted filters use the dashboard defaults."""
    return build_dashboard_page(
        read_star(spark, data_dir), year, region, measure, trend_countries
    )


def filter_options(
    spark: SparkSession, data_dir: str, preferred_year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the year, region and measure type filter options, with the defaults flagged."""
    return dashboard.filter_options(
        dashboard.build_facets_from_star(read_star(spark, data_dir)), preferred_year
    )


def slice_observations(
    spark: SparkSession, data_dir: str, selection: Selection = FEATURED_SELECTION
) -> DataFrame:
    """Return the observations that match a selection."""
    return dashboard.filter_observations(
        read_star(spark, data_dir).long_table(), selection
    )


def slice_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = OPENING_SELECTION
) -> DataFrame:
    """Return the four KPIs for a selection as numeric values and formatted strings."""
    star = read_star(spark, data_dir)
    return dashboard.compute_kpis(
        star.of_known_indicators(star.country_debt()),
        dashboard.build_cube_from_star(star),
        selection,
    )


def slice_detail(
    spark: SparkSession, data_dir: str, selection: Selection = OPENING_SELECTION
) -> DataFrame:
    """Return each country's total external debt for a selection, in descending order."""
    return dashboard.detail(read_star(spark, data_dir).country_debt(), selection)


def slice_top_countries(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the fifteen most indebted countries for each combination of year and region filters."""
    return dashboard.top_countries(read_star(spark, data_dir).country_debt(), selection)


def slice_top_indicators(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the twelve largest indicators for each combination of year, region and measure type filters."""
    return dashboard.top_indicators(
        dashboard.build_cube_from_star(read_star(spark, data_dir)), selection
    )


def trend_country_options(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the trend chart's selectable countries for each region filter."""
    return dashboard.trend_country_options(
        read_star(spark, data_dir).debt_per_country(), selection
    )


def default_trend_countries(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the trend chart's default countries for each combination of year and region filters."""
    return dashboard.default_trend_countries(
        read_star(spark, data_dir).country_debt(), selection
    )


def country_trends(
    spark: SparkSession,
    data_dir: str,
    selection: Selection | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return the debt time series of ``countries`` (default: the top five) for each year and region filter."""
    return dashboard.country_trends(
        read_star(spark, data_dir).country_debt(), selection, countries
    )


def slice_region_totals(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return each region's total external debt and share of the overall total, per year."""
    return dashboard.region_totals(read_star(spark, data_dir).country_debt(), selection)
