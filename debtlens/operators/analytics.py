"""Standard analytical queries over the star schema.

Results grouped by name combine all codes with that name; the others keep one row per fact, so
duplicate observations are preserved. To avoid skew from hot country keys or frequent amounts, facts
are pre-aggregated by code before dimension joins, and sorts use a unique column as the final tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import (
    HIGH_DEBT_USD,
    MEDIUM_DEBT_USD,
    REPORTING_YEAR,
    TOP_COUNTRIES_VIEW,
)
from debtlens.datasets import Star
from debtlens.functions.measures import debt_category
from debtlens.functions.numbers import sum_money, ratio, rounded_percent, share_exceeds
from debtlens.operators.ordering import largest_per_group, with_rank, with_running_sum
from debtlens.operators.scalars import with_scalar_columns
from debtlens.schemas import MONEY_SUM, VALUE, YEAR
from debtlens.sources.storage import materialize


def _sort_by_value_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc(VALUE), "debt_id")


def _country_debt_columns() -> list[Column]:
    return [F.col("country_name"), F.col(VALUE).alias("total_external_debt_usd")]


def _sum_and_count(df: DataFrame) -> DataFrame:
    return df.agg(
        F.sum(VALUE).alias("overall_sum"), F.count("*").alias("overall_count")
    )


def _overall_mean() -> Column:
    return ratio(F.col("overall_sum"), F.col("overall_count"))


def distinct_country_names(star: Star) -> DataFrame:
    return star.countries.select("country_name").distinct().orderBy("country_name")


def distinct_indicator_names(star: Star) -> DataFrame:
    return star.indicators.select("indicator_name").distinct().orderBy("indicator_name")


def count_countries(star: Star) -> DataFrame:
    return star.countries.agg(F.count("*").alias("total_countries"))


def count_indicators(star: Star) -> DataFrame:
    return star.indicators.agg(F.count("*").alias("total_indicators"))


def count_records(star: Star) -> DataFrame:
    return star.facts.agg(F.count("*").alias("total_records"))


def star_row_counts(star: Star) -> DataFrame:
    """Return the row counts of the three tables as a single row."""
    return with_scalar_columns(
        count_countries(star), count_indicators(star), count_records(star)
    )


def first_records(star: Star, k: int = 10) -> DataFrame:
    """Return the first ``k`` observations by id that match both dimensions. Names are joined after the limit."""
    matched = star.of_known_indicators(star.facts).join(
        star.countries, "country_code", "left_semi"
    )
    columns = [
        "debt_id",
        "country_name",
        "country_code",
        "indicator_name",
        "indicator_code",
        "year",
        VALUE,
    ]
    return (
        star.with_dimensions(matched.orderBy("debt_id").limit(k))
        .select(*columns)
        .orderBy("debt_id")
    )


def global_total(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Sum total debt across all countries. The total in billions sums the stored ``value_billions_usd``."""
    return (
        star.total_debt(year)
        .groupBy("year")
        .agg(
            F.sum(VALUE).alias("total_global_external_debt_usd"),
            F.sum("value_billions_usd").alias(
                "total_global_external_debt_billions_usd"
            ),
        )
    )


def records_per_country(star: Star) -> DataFrame:
    """Count observations per country name across all years and indicators."""
    per_code = star.with_country(star.facts.groupBy("country_code").count())
    per_name = per_code.groupBy("country_name").agg(
        F.sum("count").alias("record_count")
    )
    return per_name.orderBy(F.desc("record_count"), "country_name")


def records_above_threshold(
    star: Star, year: int = REPORTING_YEAR, threshold: int = 1_000_000_000
) -> DataFrame:
    """Return the year's observations strictly above ``threshold``, across all indicators."""
    above_threshold = star.with_indicator(
        star.country_facts(year).filter(F.col(VALUE) > threshold)
    )
    return _sort_by_value_desc(above_threshold).select(
        "country_name", "indicator_name", "year", VALUE
    )


def value_statistics(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Compute the year's minimum, maximum and mean amount across all indicators."""
    return star.facts_of(year).agg(
        F.min(VALUE).alias("minimum_debt_usd"),
        F.max(VALUE).alias("maximum_debt_usd"),
        ratio(F.sum(VALUE), F.count("*")).alias("average_debt_usd"),
    )


def total_per_country(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Sum total debt per country name."""
    per_name = star.debt_per_country(year).groupBy("country_name")
    totals = per_name.agg(
        F.lit(year).cast(YEAR).alias("year"),
        sum_money(VALUE).alias("total_external_debt_usd"),
    )
    return totals.orderBy(F.desc("total_external_debt_usd"), "country_name")


def highest_countries(star: Star, year: int = REPORTING_YEAR, k: int = 10) -> DataFrame:
    """Return the ``k`` largest total-debt observations, breaking ties by lowest id."""
    return (
        _sort_by_value_desc(star.country_debt(year))
        .limit(k)
        .select(*_country_debt_columns())
    )


def lowest_country(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return the smallest total-debt observation, breaking ties by lowest id."""
    return (
        star.country_debt(year)
        .orderBy(VALUE, "debt_id")
        .limit(1)
        .select(*_country_debt_columns())
    )


def average_per_country(star: Star) -> DataFrame:
    """Compute mean total debt per country name over its reported years."""
    per_code = (
        star.total_debt()
        .groupBy("country_code")
        .agg(F.sum(VALUE).alias(VALUE), F.count("*").alias("rows"))
    )
    per_name = star.with_country(per_code).groupBy("country_name")
    means = per_name.agg(
        ratio(F.sum(VALUE), F.sum("rows")).alias("average_external_debt_usd")
    )
    return means.orderBy(F.desc("average_external_debt_usd"), "country_name")


def total_per_indicator(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Sum amounts across all countries per indicator name and measure type, largest first."""
    per_name = star.with_indicator(star.indicator_sums(year)).groupBy(
        "indicator_name", "measure_type"
    )
    totals = per_name.agg(sum_money(VALUE).alias("total_value_usd"))
    return totals.orderBy(
        F.desc("total_value_usd"), "indicator_name", F.asc_nulls_last("measure_type")
    )


def top_indicators(star: Star, year: int = REPORTING_YEAR, k: int = 5) -> DataFrame:
    return total_per_indicator(star, year).limit(k)


def highest_indicator(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    return top_indicators(star, year, 1)


def total_per_country_indicator(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Sum amounts per country name and indicator name."""
    # A year has about one fact per country and indicator, so pre-aggregating by code has no benefit.
    per_name = star.with_indicator(star.country_facts(year)).groupBy(
        "country_name", "indicator_name"
    )
    totals = per_name.agg(F.sum(VALUE).alias("total_value_usd"))
    return totals.orderBy("country_name", F.desc("total_value_usd"), "indicator_name")


def indicators_per_country(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return the exact count of distinct indicator codes per country name."""
    per_name = star.country_facts(year).groupBy("country_name")
    counts = per_name.agg(F.count_distinct("indicator_code").alias("indicator_count"))
    return counts.orderBy(F.desc("indicator_count"), "country_name")


def countries_above_average(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return total-debt observations strictly above the mean, cross-multiplying to keep the comparison exact."""
    debt = with_scalar_columns(
        star.country_debt(year), _sum_and_count(star.total_debt(year))
    )
    above_mean = debt.filter(
        F.col(VALUE) * F.col("overall_count") > F.col("overall_sum")
    )
    mean = _overall_mean().alias("average_country_debt_usd")
    return _sort_by_value_desc(above_mean).select(*_country_debt_columns(), mean)


def rank_countries(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Rank total-debt observations. Ties share a rank and leave a gap, as with SQL ``RANK``."""
    debt = star.country_debt(year).select("year", "debt_id", "country_name", VALUE)
    ranked = with_rank(debt, ["year"], VALUE, "debt_id", "debt_rank")
    return ranked.orderBy("debt_rank", "debt_id").select(
        *_country_debt_columns(), "debt_rank"
    )


def _with_global_total(star: Star, year: int) -> DataFrame:
    return star.country_debt(year).withColumn(
        "global_total", star.total_debt(year).agg(F.sum(VALUE)).scalar()
    )


def _build_share_table(debt: DataFrame) -> DataFrame:
    share = rounded_percent(F.col(VALUE), F.col("global_total"))
    shares = debt.withColumn("percentage_contribution", share)
    ordered = shares.orderBy(
        F.desc("percentage_contribution"), F.desc(VALUE), "debt_id"
    )
    return ordered.select(*_country_debt_columns(), "percentage_contribution")


def country_shares(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return each total-debt observation's percentage of global debt, which is null if global debt is zero."""
    return _build_share_table(_with_global_total(star, year))


def major_contributors(
    star: Star, year: int = REPORTING_YEAR, share: float = 0.05
) -> DataFrame:
    """Return observations whose unrounded fraction of global debt is strictly above ``share``."""
    debt = _with_global_total(star, year)
    return _build_share_table(
        debt.filter(share_exceeds(F.col(VALUE), F.col("global_total"), share))
    )


def top_countries_per_indicator(
    star: Star, year: int = REPORTING_YEAR, k: int = 3
) -> DataFrame:
    """Return the top ``k`` observations by rank per indicator. Ties can produce more than ``k`` rows.

    The top amounts are computed first and joined back to the facts, because a rank window
    would shuffle all rows tied at the top into a single partition.
    """
    facts = star.country_facts(year).select(
        "indicator_code", VALUE, "country_name", "debt_id"
    )
    top_k = largest_per_group(facts, ["indicator_code"], VALUE, [], k)
    ranks = top_k.groupBy("indicator_code", VALUE).agg(
        F.min("position").cast("long").alias("indicator_rank")
    )
    ranked = star.with_indicator(
        facts.join(materialize(ranks), ["indicator_code", VALUE])
    )
    ordered = ranked.orderBy("indicator_name", "indicator_rank", "debt_id")
    return ordered.select("indicator_name", "country_name", VALUE, "indicator_rank")


def range_per_country(star: Star) -> DataFrame:
    """Compute maximum and minimum total debt per country name across all years, largest range first."""
    per_code = (
        star.total_debt()
        .groupBy("country_code")
        .agg(F.max(VALUE).alias("high"), F.min(VALUE).alias("low"))
    )
    per_name = star.with_country(per_code).groupBy("country_name")
    ranges = per_name.agg(
        F.max("high").alias("maximum_external_debt_usd"),
        F.min("low").alias("minimum_external_debt_usd"),
        (F.max("high") - F.min("low")).cast(MONEY_SUM).alias("debt_range_usd"),
    )
    return ranges.orderBy(F.desc("debt_range_usd"), "country_name")


def top_countries_view(
    star: Star, year: int = REPORTING_YEAR, k: int = 10
) -> DataFrame:
    """Create or replace a temp view of the ``k`` most indebted countries and return it as a DataFrame."""
    view_name = TOP_COUNTRIES_VIEW.format(k=k, year=year)
    top_k = _sort_by_value_desc(star.country_debt(year)).limit(k)
    top_k.select(
        "country_name",
        "region",
        F.col(VALUE).alias("total_external_debt_usd"),
        F.col("value_billions_usd").alias("total_external_debt_billions_usd"),
    ).createOrReplaceTempView(view_name)
    return top_k.sparkSession.table(view_name)


def debt_categories(
    star: Star,
    year: int = REPORTING_YEAR,
    high: int = HIGH_DEBT_USD,
    medium: int = MEDIUM_DEBT_USD,
) -> DataFrame:
    """Classify each total-debt observation as high, medium or low."""
    category = debt_category(F.col(VALUE), high, medium).alias("debt_category")
    return _sort_by_value_desc(star.country_debt(year)).select(
        *_country_debt_columns(), category
    )


def cumulative_per_country(star: Star) -> DataFrame:
    """Compute the running sum of total debt per country code, ordered by year and id."""
    debt = star.total_debt().select("country_code", "year", "debt_id", VALUE)
    running_totals = with_running_sum(
        debt, ["country_code"], ["year", "debt_id"], VALUE, "running"
    )
    ordered = star.with_country(running_totals).orderBy(
        "country_name", "year", "debt_id"
    )
    cumulative = F.col("running").cast(MONEY_SUM).alias("cumulative_external_debt_usd")
    return ordered.select("country_name", "year", VALUE, cumulative)


def indicators_above_average(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return one row per indicator code whose mean exceeds the year's overall mean, using an exact comparison."""
    per_code = star.indicator_sums(year)
    overall = per_code.agg(
        F.sum(VALUE).alias("overall_sum"), F.sum("rows").alias("overall_count")
    )
    is_above_mean = F.col(VALUE) * F.col("overall_count") > F.col(
        "overall_sum"
    ) * F.col("rows")
    above_mean = star.with_indicator(
        with_scalar_columns(per_code, overall).filter(is_above_mean)
    ).select(
        "indicator_name",
        ratio(F.col(VALUE), F.col("rows")).alias("indicator_average_usd"),
        _overall_mean().alias("overall_average_usd"),
    )
    return above_mean.orderBy(F.desc("indicator_average_usd"), "indicator_name")


def dominant_indicator(star: Star, year: int = REPORTING_YEAR) -> DataFrame:
    """Return the largest observation per country code, breaking ties by lowest indicator code."""
    matched = star.of_known_indicators(star.facts_of(year))
    largest = largest_per_group(matched, ["country_code"], VALUE, ["indicator_code"], 1)
    return _sort_by_value_desc(star.with_dimensions(largest)).select(
        "country_name",
        F.col("indicator_name").alias("dominant_indicator"),
        F.col(VALUE).alias("dominant_indicator_value_usd"),
    )
