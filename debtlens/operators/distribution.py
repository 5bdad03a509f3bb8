"""Distribution statistics for amounts across countries, regions and income groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import ALL, UNKNOWN
from debtlens.datasets import Star
from debtlens.functions.numbers import sum_money, percent, ratio
from debtlens.operators.dashboard import fill_unknown
from debtlens.operators.history import amounts, country_amounts
from debtlens.operators.ordering import number_within_groups
from debtlens.schemas import VALUE
from debtlens.sources.storage import materialize

QUANTILES = {"p25_usd": 0.25, "median_usd": 0.5, "p75_usd": 0.75, "p95_usd": 0.95}

_INDICATOR_YEAR_KEYS = ["indicator_code", "year"]


def compute_concentration(facts: DataFrame, k: int = 10) -> DataFrame:
    """Compute top-``k`` share, Herfindahl index and Gini coefficient of positive amounts per indicator and year."""
    positive_df = amounts(facts).filter(F.col(VALUE) > 0)
    ranked_df = number_within_groups(
        positive_df, _INDICATOR_YEAR_KEYS, VALUE, "country_code"
    )
    amount = F.col(VALUE)
    position = F.col("position")
    group_size = F.col("group_size")
    total = F.sum(amount)
    amount_as_double = amount.cast("double")
    return ranked_df.groupBy(*_INDICATOR_YEAR_KEYS).agg(
        F.count("*").alias("country_count"),
        sum_money(amount).alias("total_usd"),
        percent(F.sum(F.when(position > group_size - k, amount)), total).alias(
            "top_share_pct"
        ),
        ratio(ratio(F.sum(amount_as_double * amount_as_double), total), total).alias(
            "herfindahl"
        ),
        (
            ratio(F.sum((2 * position - group_size - 1) * amount), total) / F.count("*")
        ).alias("gini"),
    )


def region_income_rollup(star: Star) -> DataFrame:
    """Aggregate total debt per year by region and income group, with both subtotals and the grand total."""
    # With one row per country and year, count(*) equals the distinct country count at every grouping level.
    debt_df = fill_unknown(star.with_country(country_amounts(star.total_debt())))
    grouping_sets = {
        "region_income": ["year", "region", "income_group"],
        "region": ["year", "region"],
        "income": ["year", "income_group"],
        "total": ["year"],
    }
    totals_df = debt_df.groupingSets(
        list(grouping_sets.values()), "year", "region", "income_group"
    ).agg(
        F.grouping_id().cast("int").alias("level_index"),
        sum_money(VALUE).alias(VALUE),
        F.count("*").alias("country_count"),
    )
    level = F.lit(list(grouping_sets))[F.col("level_index")].alias("level")
    rollup_df = totals_df.select(
        "year", level, "region", "income_group", VALUE, "country_count"
    )
    return rollup_df.fillna(ALL, ["region", "income_group"])


def approximate_quantiles(
    facts: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quantiles per indicator and year, with a relative rank error of at most ``1 / accuracy``.

    The sketch stores doubles, which lose precision for large amounts. A second scan maps each estimate
    back to an observed amount: the nearest in exact rank among those that cast to the same double.
    """
    amount_as_double = F.col(VALUE).cast("double")
    estimates_df = facts.groupBy(*_INDICATOR_YEAR_KEYS).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(amount_as_double, list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    # Collapse amounts between two estimates into one count row that sorts before the higher estimate's amounts.
    bucket = F.size(
        F.filter("estimates", lambda estimate: estimate < amount_as_double)
    ).alias("zone")
    candidate = F.when(
        F.array_contains("estimates", amount_as_double), F.col(VALUE)
    ).alias(VALUE)
    counts_df = (
        facts.join(materialize(estimates_df), _INDICATOR_YEAR_KEYS)
        .groupBy(*estimates_df.columns, bucket, candidate)
        .count()
    )
    rank_window = Window.partitionBy(*_INDICATOR_YEAR_KEYS).orderBy(
        "zone", F.asc_nulls_first(VALUE)
    )
    ranked_df = counts_df.withColumn("rank", F.sum("count").over(rank_window))

    def resolve_quantile(index: int, quantile: float) -> Column:
        matching_amount = F.when(
            amount_as_double == F.col("estimates")[index], F.col(VALUE)
        )
        return F.coalesce(
            F.min(
                F.when(F.col("rank") >= quantile * F.col("row_count"), matching_amount)
            ),
            F.max(matching_amount),
        )

    quantile_exprs = (
        resolve_quantile(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    )
    return ranked_df.groupBy(*_INDICATOR_YEAR_KEYS, "row_count").agg(*quantile_exprs)


def approximate_reporters(star: Star, log_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct counts of countries and country-indicator pairs per year and measure type.

    A theta sketch keeps the ``2 ** log_sketch_size`` lowest hashes. It is exact up to that cardinality,
    has about 0.8% error above it at the default size, and is unaffected by row order and duplicates.
    """
    enriched_df = star.with_indicator(star.facts).fillna(UNKNOWN, ["measure_type"])
    keys_by_metric = {
        "approx_countries": ["country_code"],
        "approx_series": ["country_code", "indicator_code"],
    }
    return enriched_df.groupBy("year", "measure_type").agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_estimate(
                F.theta_sketch_agg(F.xxhash64(*keys), log_sketch_size)
            ).alias(name)
            for name, keys in keys_by_metric.items()
        ),
    )
