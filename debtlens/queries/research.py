"""Multi-year queries on the fact table: time series, distributions and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.models import clustering, forecast, trend_index
from debtlens.operators import correlation, distribution, history
from debtlens.sources.tables import read_star


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change for each country and indicator."""
    return history.year_over_year_change(read_star(spark, data_dir).facts)


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's debt rank, global share and debt category by year."""
    return history.rank_history(read_star(spark, data_dir).total_debt())


def debt_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's annual debt change into like-for-like growth and panel entries and exits."""
    return history.decompose_debt_growth(read_star(spark, data_dir))


def indicator_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator as a percentage of the country's total debt."""
    return history.share_of_total_debt(read_star(spark, data_dir).facts)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year coverage and gaps for each country and indicator."""
    return history.series_coverage(read_star(spark, data_dir).facts)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing years within each country's series and flag the filled rows."""
    return history.interpolate_missing_years(read_star(spark, data_dir).facts)


def pivot_years_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fact table to one column per year."""
    return history.pivot_years(read_star(spark, data_dir))


def concentration_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concentration metrics across countries for each indicator and year."""
    return distribution.compute_concentration(read_star(spark, data_dir).facts)


def region_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each year's total external debt by region and income group, with all subtotals."""
    return distribution.region_income_rollup(read_star(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 95th percentile for each indicator and year."""
    return distribution.approximate_quantiles(read_star(spark, data_dir).facts)


def approx_distinct_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of countries and series by measure type and year."""
    return distribution.approximate_reporters(read_star(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between indicators across countries and years."""
    return correlation.compute_indicator_correlations(read_star(spark, data_dir).facts)


def coverage_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an annual debt index adjusted for countries entering and leaving the panel."""
    return trend_index.compute_coverage_adjusted_trend(
        read_star(spark, data_dir).total_debt()
    )


def cluster_debt_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries by the shape of their debt trajectories."""
    return clustering.cluster_debt_trajectories(read_star(spark, data_dir).total_debt())


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual amounts for each series in the reporting year."""
    return forecast.forecast(read_star(spark, data_dir).facts)
