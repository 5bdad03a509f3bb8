"""The four summary tables and the headline metrics for a reporting year."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import REPORTING_YEAR, TOTAL_DEBT_CODE
from debtlens.datasets import Star
from debtlens.functions.numbers import to_billions, sum_money, sum_or_zero
from debtlens.operators.scalars import with_scalar_columns
from debtlens.schemas import STAR_TO_LONG_NAMES, VALUE, YEAR
from debtlens.session import run_concurrently
from debtlens.sources.storage import materialize

COUNTRY_DEBT_COLUMNS = [
    "country_name",
    "country_code",
    "region",
    "income_group",
    "year",
    VALUE,
    "value_billions_usd",
]


@dataclass(frozen=True)
class Summaries:
    """The panel aggregates needed to build the report."""

    year: int
    top_countries: DataFrame
    indicator_totals: DataFrame
    region_totals: DataFrame
    trend: DataFrame
    headline: DataFrame


def totals_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum amounts by ``keys``, in dollars and unrounded billions, excluding rows with a null key."""
    # Unlike dropna, one predicate per key can be pushed down to whichever side of a join has the key.
    filtered = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    sums = filtered.groupBy(*keys).agg(sum_money(VALUE).alias(VALUE))
    return sums.withColumn("value_billions_usd", to_billions(F.col(VALUE)))


def top_countries(debt: DataFrame, k: int = 20) -> DataFrame:
    """Return a year's ``k`` largest total-debt rows in descending order; ties go to the lower id."""
    return debt.orderBy(F.desc(VALUE), "debt_id").limit(k).select(*COUNTRY_DEBT_COLUMNS)


def indicator_totals(df: DataFrame) -> DataFrame:
    """Sum a year's rows by series, largest first."""
    totals = totals_by(df, "series_code", "series_name", "measure_type")
    return totals.orderBy(F.desc(VALUE), "series_code", "series_name")


def region_totals(debt: DataFrame) -> DataFrame:
    """Sum a year's total-debt rows by region, largest first. An empty string counts as a region."""
    return totals_by(debt, "region").orderBy(F.desc(VALUE), "region")


def global_trend(debt: DataFrame) -> DataFrame:
    """Sum total-debt rows by year. Missing years are not filled in."""
    return totals_by(debt, "year").orderBy("year")


def summarize(
    long_df: DataFrame, year: int = REPORTING_YEAR, total_code: str = TOTAL_DEBT_CODE
) -> Summaries:
    """Build all summaries from a long-format table."""
    debt = long_df.filter(
        (F.col("series_code") == total_code) & (F.col("year") == year)
    )
    yearly_sums = _sums_per_year(long_df, "series_code", "series_name", "measure_type")
    return _build_summaries(
        year, total_code, debt, yearly_sums, long_df.select("country_code").distinct()
    )


def summarize_star(star: Star, year: int = REPORTING_YEAR) -> Summaries:
    """Like ``summarize``, for a star schema. Only the year's total-debt facts are joined to country attributes."""
    yearly_sums = star.with_indicator(
        _sums_per_year(star.of_known_countries(star.facts), "indicator_code")
    )
    country_codes = star.with_country(
        star.of_known_indicators(star.facts).select("country_code").distinct()
    )
    debt = star.with_dimensions(star.total_debt(year))
    return _build_summaries(
        year,
        star.total_code,
        debt,
        yearly_sums.withColumnsRenamed(STAR_TO_LONG_NAMES),
        country_codes,
    )


def _sums_per_year(df: DataFrame, *series_cols: str) -> DataFrame:
    return df.groupBy("year", *series_cols).agg(
        sum_money(VALUE).alias(VALUE), F.count("*").alias("rows")
    )


def _build_summaries(
    year: int,
    total_code: str,
    debt: DataFrame,
    yearly_sums: DataFrame,
    country_codes: DataFrame,
) -> Summaries:
    """Build the summaries from the year's total debt and the sums per year and series, materializing each once."""
    inputs = {
        "debt": debt.select("debt_id", *COUNTRY_DEBT_COLUMNS),
        "sums": yearly_sums.select(
            "year", "series_code", "series_name", "measure_type", VALUE, "rows"
        ),
        "countries": country_codes.agg(F.count("country_code").alias("countries")),
    }
    tasks = {name: partial(materialize, df) for name, df in inputs.items()}
    debt, yearly_sums, country_count = run_concurrently(
        debt.sparkSession, tasks
    ).values()
    series_totals = indicator_totals(yearly_sums.filter(F.col("year") == year))
    counts = yearly_sums.agg(
        F.zeroifnull(F.sum("rows")).alias("rows"),
        F.count_distinct("series_code").alias("series"),
    ).select(
        F.lit(year).cast(YEAR).alias("main_year"),
        F.col("rows").alias("row_count"),
        country_count.scalar().alias("country_count"),
        F.col("series").alias("indicator_count"),
    )
    return Summaries(
        year=year,
        top_countries=top_countries(debt),
        indicator_totals=series_totals,
        region_totals=region_totals(debt),
        trend=global_trend(yearly_sums.filter(F.col("series_code") == total_code)),
        headline=_build_headline_metrics(counts, debt, series_totals),
    )


def _build_headline_metrics(
    counts: DataFrame, debt: DataFrame, series_totals: DataFrame
) -> DataFrame:
    """Build one row of counts, the year's total debt and extremes. Empty input gives a zero total and null extremes."""
    country_metrics = debt.agg(
        sum_or_zero(VALUE).alias("total_external_debt_usd"),
        to_billions(sum_or_zero(VALUE)).alias("total_external_debt_billions_usd"),
        F.min_by("country_name", F.struct(F.negative(VALUE), "debt_id")).alias(
            "top_country"
        ),
        to_billions(F.max(VALUE)).alias("top_country_debt_billions_usd"),
        F.min_by("country_name", F.struct(VALUE, "debt_id")).alias("lowest_country"),
        to_billions(F.min(VALUE)).alias("lowest_country_debt_billions_usd"),
    )
    top_indicator = series_totals.limit(1).selectExpr(
        "series_name AS top_indicator",
        "value_billions_usd AS top_indicator_billions_usd",
    )
    return with_scalar_columns(counts, country_metrics, top_indicator)
