"""Standard analytics queries on the star schema. Queries that take a ``year`` filter to that year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import REPORTING_YEAR, TOTAL_DEBT_CODE
from debtlens.operators import analytics
from debtlens.plans.analytics_suite import run_suite
from debtlens.sources.storage import new_temp_path
from debtlens.sources.tables import read_star


def run_analytics_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORTING_YEAR,
    total_code: str = TOTAL_DEBT_CODE,
) -> DataFrame:
    """Run all queries in this module, save the results and return the row count for each query."""
    results_dir = output_dir or new_temp_path(spark, "answers")
    return run_suite(read_star(spark, data_dir, total_code), results_dir, year).drop(
        "control_total"
    )


def distinct_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country names, sorted."""
    return analytics.distinct_country_names(read_star(spark, data_dir))


def distinct_indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct indicator names, sorted."""
    return analytics.distinct_indicator_names(read_star(spark, data_dir))


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries, indicators and observations."""
    return analytics.star_row_counts(read_star(spark, data_dir))


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten observations with the lowest IDs, including country and indicator names."""
    return analytics.first_records(read_star(spark, data_dir))


def global_total(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return total external debt across all countries."""
    return analytics.global_total(read_star(spark, data_dir), year)


def records_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per country name across all years."""
    return analytics.records_per_country(read_star(spark, data_dir))


def records_above_threshold(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return observations above one billion dollars."""
    return analytics.records_above_threshold(read_star(spark, data_dir), year)


def value_statistics(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the minimum, maximum and mean amount."""
    return analytics.value_statistics(read_star(spark, data_dir), year)


def total_per_country(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return total external debt per country name."""
    return analytics.total_per_country(read_star(spark, data_dir), year)


def highest_countries(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the ten largest total-debt observations."""
    return analytics.highest_countries(read_star(spark, data_dir), year)


def lowest_country(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the smallest total-debt observation."""
    return analytics.lowest_country(read_star(spark, data_dir), year)


def average_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean total external debt per country name across all years."""
    return analytics.average_per_country(read_star(spark, data_dir))


def total_per_indicator(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Sum amounts by indicator name and measure type across all countries."""
    return analytics.total_per_indicator(read_star(spark, data_dir), year)


def highest_indicator(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the indicator with the largest total."""
    return analytics.highest_indicator(read_star(spark, data_dir), year)


def top_indicators(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the five indicators with the largest totals."""
    return analytics.top_indicators(read_star(spark, data_dir), year)


def total_per_country_indicator(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Sum amounts by country name and indicator name."""
    return analytics.total_per_country_indicator(read_star(spark, data_dir), year)


def indicators_per_country(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Count distinct indicators per country name."""
    return analytics.indicators_per_country(read_star(spark, data_dir), year)


def countries_above_average(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return total-debt observations above the mean total debt."""
    return analytics.countries_above_average(read_star(spark, data_dir), year)


def rank_countries(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Rank total-debt observations by amount, descending."""
    return analytics.rank_countries(read_star(spark, data_dir), year)


def country_shares(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each total-debt observation as a percentage of global debt."""
    return analytics.country_shares(read_star(spark, data_dir), year)


def major_contributors(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return total-debt observations above five percent of global debt."""
    return analytics.major_contributors(read_star(spark, data_dir), year)


def top_countries_per_indicator(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the top three observations per indicator, including ties."""
    return analytics.top_countries_per_indicator(read_star(spark, data_dir), year)


def range_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range (max minus min) of total debt per country name across all years."""
    return analytics.range_per_country(read_star(spark, data_dir))


def top_countries_view(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Create or replace the view of the ten most indebted countries and return its rows."""
    return analytics.top_countries_view(read_star(spark, data_dir), year)


def debt_categories(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Classify each total-debt observation as high, medium or low."""
    return analytics.debt_categories(read_star(spark, data_dir), year)


def cumulative_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative sum of each country's total debt across all years."""
    return analytics.cumulative_per_country(read_star(spark, data_dir))


def indicators_above_average(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return indicators whose mean amount exceeds the mean of all observations."""
    return analytics.indicators_above_average(read_star(spark, data_dir), year)


def dominant_indicator(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the indicator with the largest amount for each country."""
    return analytics.dominant_indicator(read_star(spark, data_dir), year)
