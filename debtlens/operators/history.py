"""Time series transformations for yearly debt data.

An amount is the sum of an observation's fact rows. Pre-aggregating them bounds window partition and
array sizes by the number of years or indicators, regardless of how many rows a country has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import END_YEAR, START_YEAR, TOTAL_DEBT_CODE
from debtlens.datasets import Star
from debtlens.functions.measures import debt_category
from debtlens.functions.numbers import divide_money, percent, sum_or_zero
from debtlens.functions.text import unknown_if_empty
from debtlens.operators.ordering import with_rank
from debtlens.operators.scalars import with_scalar_columns
from debtlens.schemas import (
    MONEY,
    MONEY_SUM,
    OBSERVATION_KEY,
    SERIES_KEY,
    VALUE,
    YEAR,
    year_column,
)

# Approximate maximum number of fact rows per pivot task, regardless of the session's shuffle partition count.
_FACTS_PER_TASK = 500_000


def amounts(facts: DataFrame) -> DataFrame:
    """Sum amounts by country, indicator and year."""
    return facts.groupBy(*OBSERVATION_KEY).agg(F.sum(VALUE).alias(VALUE))


def country_amounts(debt: DataFrame) -> DataFrame:
    """Sum the facts of a single indicator by country and year."""
    return debt.groupBy("country_code", "year").agg(F.sum(VALUE).alias(VALUE))


def amounts_by_year(facts: DataFrame, keys: Sequence[str], years: range) -> DataFrame:
    """Pivot to one row per key and one amount column per year, with nulls for missing years.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two. The narrow facts are repartitioned
    before aggregating: they are stored by year, so keys are nearly unique within a task and partial aggregation
    would widen each row with a sum for every year. Rows are counted first to choose the number of partitions.
    """
    year_sums = [
        F.expr(f"sum({VALUE}) FILTER (WHERE year = {year}) AS {year_column(year)}")
        for year in years
    ]
    filtered_df = facts.filter(F.col("year").between(years[0], years[-1])).select(
        *keys, "year", VALUE
    )
    num_partitions = max(
        math.ceil(filtered_df.count() / _FACTS_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    return filtered_df.repartition(num_partitions, *keys).groupBy(*keys).agg(*year_sums)


def _previous_year_value(column: str, keys: Sequence[str]) -> Column:
    """Return the column's value for the previous calendar year, or null if that year is missing."""
    window = Window.partitionBy(*keys).orderBy("year")
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def year_over_year_change(facts: DataFrame) -> DataFrame:
    """Return each amount with its year-over-year change in dollars and as a percentage."""
    change = (F.col(VALUE) - F.col("previous_usd")).cast(MONEY_SUM)
    with_previous_df = amounts(facts).withColumn(
        "previous_usd", _previous_year_value(VALUE, SERIES_KEY)
    )
    return with_previous_df.withColumns(
        {"change_usd": change, "change_pct": percent(change, F.col("previous_usd"))}
    )


def rank_history(debt: DataFrame) -> DataFrame:
    """Compute each country's yearly rank, global share, debt category and year-over-year rank gain."""
    ranked_df = with_rank(
        country_amounts(debt), ["year"], VALUE, "country_code", "debt_rank"
    )
    # Safe to broadcast: year is a 16-bit integer, which bounds the row count.
    year_totals_df = F.broadcast(
        debt.groupBy("year").agg(F.sum(VALUE).alias("year_total"))
    )
    return ranked_df.join(year_totals_df, "year").select(
        "country_code",
        "year",
        F.col(VALUE).alias("total_external_debt_usd"),
        "debt_rank",
        percent(F.col(VALUE), F.col("year_total")).alias("share_pct"),
        debt_category(F.col(VALUE)).alias("debt_category"),
        (
            _previous_year_value("debt_rank", ["country_code"]) - F.col("debt_rank")
        ).alias("rank_gain"),
    )


def decompose_debt_growth(star: Star) -> DataFrame:
    """Decompose each region's year-over-year change in total debt.

    The components are the change for countries reporting in both years, the debt of countries entering
    the dataset, and the debt of those leaving it. Only the first is real growth; the others are coverage changes.
    """
    debt = star.total_debt()
    year = F.col("year").cast("int")
    null_amount = F.lit(None).cast(MONEY)
    stacked_amounts = F.stack(
        F.lit(2), year, F.col(VALUE), null_amount, year + 1, null_amount, F.col(VALUE)
    )
    year_pairs_df = (
        debt.select(
            "country_code", stacked_amounts.alias("year", "current", "previous")
        )
        .groupBy("country_code", "year")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    current = F.col("current")
    previous = F.col("previous")
    components_df = (
        star.with_country(year_pairs_df)
        .groupBy("year", unknown_if_empty("region").alias("region"))
        .agg(
            sum_or_zero(previous).alias("previous_usd"),
            sum_or_zero(current - previous).alias("continuing_change_usd"),
            sum_or_zero(F.when(previous.isNull(), current)).alias("entering_usd"),
            sum_or_zero(F.when(current.isNull(), previous)).alias("leaving_usd"),
            sum_or_zero(current).alias(VALUE),
        )
    )
    year_range_df = debt.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    in_range_df = with_scalar_columns(components_df, year_range_df).filter(
        "year > first_year AND year <= last_year"
    )
    return in_range_df.select(*components_df.columns).withColumn(
        "year", F.col("year").cast(YEAR)
    )


def share_of_total_debt(
    facts: DataFrame, total_code: str = TOTAL_DEBT_CODE
) -> DataFrame:
    """Express each series other than ``total_code`` as a percentage of total debt for the same country and year."""
    is_total = F.col("indicator_code") == total_code
    total = F.max(F.when(is_total, F.col(VALUE))).over(
        Window.partitionBy("country_code", "year")
    )
    with_total_df = (
        amounts(facts).withColumn("total_external_debt_usd", total).filter(~is_total)
    )
    return with_total_df.withColumn(
        "share_pct", percent(F.col(VALUE), F.col("total_external_debt_usd"))
    )


def series_coverage(facts: DataFrame) -> DataFrame:
    """Return the year range, present and missing year counts, and longest gap per country and indicator."""
    series_years_df = facts.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_set("year")).alias("years")
    )
    first_year = F.array_min("years")
    last_year = F.array_max("years")
    year_count = F.size("years")
    gaps = F.zip_with(
        "years",
        F.slice("years", 2, year_count),
        lambda year, next_year: next_year - 1 - year,
    )
    return series_years_df.select(
        *SERIES_KEY,
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        year_count.alias("years_present"),
        (last_year + 1 - first_year - year_count).alias("years_missing"),
        F.zeroifnull(F.array_max(gaps)).alias("longest_gap"),
    )


def interpolate_missing_years(facts: DataFrame) -> DataFrame:
    """Fill gaps within each series' year range, for charts and models that need a continuous series.

    Missing years are linearly interpolated between the nearest observations and flagged with ``is_filled``.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    gap = F.coalesce(F.lead("year").over(window) - F.col("year").cast("int"), F.lit(1))
    with_next_df = amounts(facts).withColumns(
        {"gap": gap, "next_usd": F.lead(VALUE).over(window)}
    )
    step, gap = F.col("step"), F.col("gap")
    weighted_sum = F.col(VALUE) * (gap - step) + F.col("next_usd") * step
    return with_next_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), gap - 1))
    ).select(
        *SERIES_KEY,
        (F.col("year") + step).cast(YEAR).alias("year"),
        F.when(step > 0, divide_money(weighted_sum, gap))
        .otherwise(F.col(VALUE))
        .alias(VALUE),
        (step > 0).alias("is_filled"),
    )


def pivot_years(
    star: Star, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Pivot the facts to the publisher's wide format: one row per country and indicator, one column per year."""
    years = range(start_year, end_year + 1)
    wide_df = star.with_dimensions(amounts_by_year(star.facts, SERIES_KEY, years))
    return wide_df.select(
        "country_code",
        "country_name",
        "indicator_code",
        "indicator_name",
        *map(year_column, years),
    )
