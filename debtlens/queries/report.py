"""Summary and report queries for a reporting year, computed from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import REPORTING_YEAR
from debtlens.operators import reporting, summaries
from debtlens.plans.report import build_report, write_summaries
from debtlens.schemas import STAR_TO_LONG_NAMES
from debtlens.sources.storage import new_temp_path
from debtlens.sources.tables import read_star


def build_debt_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Write the summaries, build the report from those files, and return the union of its tables."""
    output_path = output_dir or new_temp_path(spark, "report")
    write_summaries(
        summaries.summarize_star(read_star(spark, data_dir), year), output_path
    )
    return build_report(spark, output_path, output_path).tables


def report_insights(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the report's five findings."""
    trend_df = summaries.global_trend(read_star(spark, data_dir).country_debt())
    return reporting.findings(
        year,
        top_countries(spark, data_dir, year),
        region_totals(spark, data_dir, year),
        trend_df,
    )


def top_countries(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the top 20 countries by total external debt."""
    return summaries.top_countries(read_star(spark, data_dir).country_debt(year))


def indicator_totals(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Sum each indicator across all countries."""
    star = read_star(spark, data_dir)
    totals_df = summaries.totals_by(star.facts_of(year), "indicator_code")
    return summaries.indicator_totals(
        star.with_indicator(totals_df).withColumnsRenamed(STAR_TO_LONG_NAMES)
    )


def region_totals(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return total external debt by region."""
    return summaries.region_totals(read_star(spark, data_dir).debt_per_country(year))


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total external debt across all countries by year."""
    return summaries.global_trend(read_star(spark, data_dir).total_debt())


def headline_summary(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return a single-row summary of dataset counts, total debt and the highest and lowest values."""
    return summaries.summarize_star(read_star(spark, data_dir), year).headline


def top_n_concentration(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the percentage of total external debt owed by the top 10 debtors."""
    return reporting.top_n_concentration(read_star(spark, data_dir).total_debt(year))


def leading_region_share(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the region with the most external debt and its percentage of the total."""
    return reporting.leading_region_share(
        read_star(spark, data_dir).debt_per_country(year)
    )


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in global external debt from the first year to the last."""
    return reporting.period_change(global_trend(spark, data_dir))


def key_metrics(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the report's seven key metrics as formatted strings."""
    return reporting.key_metrics(headline_summary(spark, data_dir, year))


def country_league_table(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build the report table of the top 10 countries by debt."""
    return reporting.country_league_table(top_countries(spark, data_dir, year))


def region_table(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build the report table of debt by region."""
    return reporting.region_table(region_totals(spark, data_dir, year))


def indicator_table(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build the report table of the top 10 indicators by total amount."""
    return reporting.indicator_table(indicator_totals(spark, data_dir, year))


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each observation's amount as currency strings for the report and the dashboard."""
    return reporting.format_measures(read_star(spark, data_dir).facts)
