"""Creditor-level reconciliation and claim aggregation for a raw export.

Rows are deduplicated by taking the maximum amount per debtor, series, creditor and year. Yearly amounts
stay in an array and are exploded as late as possible, so keys are shuffled once per row rather than per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from debtlens.config import END_YEAR, START_YEAR, TOTAL_DEBT_CODE
from debtlens.functions.numbers import sum_money, percent
from debtlens.functions.sql_text import constant_array
from debtlens.operators import cleaning
from debtlens.schemas import MONEY_SUM, YEAR
from debtlens.sources.storage import materialize

_SERIES_KEY = ["country_code", "series_code"]
_CREDITOR_COLUMN = "counterpart_area_code"


def reconcile_counterparts(
    wide_df: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Compare each reported all-creditor total with the sum of the individual creditor amounts."""
    years = cleaning.get_available_years(wide_df, start_year, end_year)
    amounts_df = _select_creditor_amounts(wide_df, years)
    is_world = cleaning.is_all_creditors()
    world_df = (
        amounts_df.filter(is_world)
        .groupBy(*_SERIES_KEY)
        .agg(_aggregate_per_year("max", years).alias("world_usd"))
    )
    creditors_df = (
        _max_amounts_per_creditor(amounts_df.filter(~is_world), years)
        .groupBy(*_SERIES_KEY)
        .agg(
            _aggregate_per_year("count", years).alias("creditor_count"),
            _aggregate_per_year("sum", years).alias("creditors_usd"),
        )
    )
    comparison_df = _explode_years(
        world_df.join(creditors_df, _SERIES_KEY),
        _SERIES_KEY,
        years,
        "world_usd",
        "creditor_count",
        "creditors_usd",
    )
    difference = (F.col("world_usd") - F.col("creditors_usd")).cast(MONEY_SUM)
    return comparison_df.dropna(subset=["world_usd", "creditors_usd"]).withColumn(
        "difference_usd", difference
    )


def compute_creditor_positions(
    wide_df: DataFrame,
    country_meta: DataFrame,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Compute each creditor's yearly claims, share of all claims and largest debtor, for debtors with a region.

    For creditors that are also debtors, ``net_usd`` is their claims minus their own total debt.
    """
    years = cleaning.get_available_years(wide_df, start_year, end_year)
    debt_df = _max_amounts_per_creditor(
        _select_creditor_amounts(wide_df, years).filter(
            F.col("series_code") == TOTAL_DEBT_CODE
        ),
        years,
    )
    country_debt_df = materialize(
        debt_df.join(
            cleaning.select_countries_with_region(country_meta),
            "country_code",
            "left_semi",
        )
    )
    yearly_df = _explode_years(
        country_debt_df, ["country_code", _CREDITOR_COLUMN], years, "amounts"
    ).dropna(subset="amounts")
    amount = F.col("amounts")
    is_world = cleaning.is_all_creditors()

    claims_df = yearly_df.filter(~is_world)
    positions_df = claims_df.groupBy(
        F.col(_CREDITOR_COLUMN).alias("creditor_code"), "year"
    ).agg(
        F.count("*").alias("debtor_count"),
        sum_money(amount).alias("claims_usd"),
        F.min(F.struct(-amount, "country_code"))["country_code"].alias(
            "top_debtor_code"
        ),
        F.max(amount).alias("top_debtor_usd"),
    )
    liabilities_df = yearly_df.filter(is_world).select(
        F.col("country_code").alias("creditor_code"), "year", amount.alias("owed_usd")
    )
    # Safe to broadcast: one row per year.
    year_totals_df = F.broadcast(
        claims_df.groupBy("year").agg(F.sum(amount).alias("year_total"))
    )
    return (
        positions_df.join(liabilities_df, ["creditor_code", "year"], "left")
        .join(year_totals_df, "year")
        .select(
            "creditor_code",
            "year",
            "debtor_count",
            "claims_usd",
            percent(F.col("claims_usd"), F.col("year_total")).alias("share_pct"),
            "top_debtor_code",
            "top_debtor_usd",
            (F.col("claims_usd") - F.col("owed_usd")).cast(MONEY_SUM).alias("net_usd"),
        )
    )


def _select_creditor_amounts(wide_df: DataFrame, years: Sequence[int]) -> DataFrame:
    trimmed_df = cleaning.trim_cells(wide_df).withColumn(
        _CREDITOR_COLUMN, F.upper(_CREDITOR_COLUMN)
    )
    valid_df = trimmed_df.filter(
        " AND ".join(
            f"{key_column} != ''" for key_column in [*_SERIES_KEY, _CREDITOR_COLUMN]
        )
    )
    return valid_df.select(
        *_SERIES_KEY,
        _CREDITOR_COLUMN,
        cleaning.parse_year_amounts(years).alias("amounts"),
    )


def _aggregate_per_year(agg_function: str, years: Sequence[int]) -> Column:
    return F.array(
        *(F.expr(f"{agg_function}(amounts[{index}])") for index in range(len(years)))
    )


def _max_amounts_per_creditor(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.groupBy(*_SERIES_KEY, _CREDITOR_COLUMN).agg(
        _aggregate_per_year("max", years).alias("amounts")
    )


def _explode_years(
    df: DataFrame, id_columns: Sequence[str], years: Sequence[int], *array_columns: str
) -> DataFrame:
    with_years_df = df.withColumn("year", constant_array(years).cast(ArrayType(YEAR)))
    return with_years_df.select(
        *id_columns, F.inline(F.arrays_zip("year", *array_columns))
    )
