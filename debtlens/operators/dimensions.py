"""Build the star schema tables and the long table from a cleaned panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import END_YEAR, START_YEAR
from debtlens.datasets import Release, Star
from debtlens.operators import cleaning
from debtlens.operators.ordering import top_per_group
from debtlens.schemas import (
    COUNTRIES,
    FACTS,
    INDICATORS,
    LONG_TABLE_SCHEMA,
    LONG_TO_STAR_NAMES,
    STAR_TO_LONG_NAMES,
)
from debtlens.sources.storage import materialize


def earliest_observations(
    release: Release, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Return each wide row's first observation in panel order, without IDs.

    Uses the earliest non-null year and the first metadata row per code. The result includes the first
    row of every country and series, so the dimensions can be derived without building the full panel.
    """
    years = cleaning.get_available_years(release.wide, start_year, end_year)
    enriched_df = cleaning.join_attributes(
        cleaning.with_measure_type(cleaning.select_panel_rows(release.wide)),
        materialize(
            _first_row_per_code(
                cleaning.select_countries_with_region(release.country_meta),
                "country_code",
            )
        ),
        _first_row_per_code(
            cleaning.select_series_attributes(release.series_meta), "series_code"
        ),
    )
    parsed_df = enriched_df.withColumn("amounts", cleaning.parse_year_amounts(years))
    first_non_null_position = F.array_position(
        F.transform("amounts", F.isnotnull), True
    ).cast("int")
    leading_amounts = F.posexplode_outer(
        F.slice("amounts", F.lit(1), first_non_null_position)
    ).alias("index", "cell")
    earliest_df = parsed_df.select(*cleaning.DESCRIPTION, leading_amounts).dropna(
        subset="cell"
    )
    return earliest_df.withColumns(cleaning.observation_columns(years)).select(
        *cleaning.PANEL_COLUMNS
    )


def _first_row_per_code(df: DataFrame, code_column: str) -> DataFrame:
    """Deduplicate by code, keeping the first row in panel order. Nulls are not filled from later rows."""
    sort_columns = ["debt_id"] if "debt_id" in df.columns else cleaning.PANEL_ORDER
    sort_order = [F.asc_nulls_last(name) for name in sort_columns if name in df.columns]
    # Group by a binary copy of the code, or Spark would reuse a join's partitioning and leave a skewed key unsplit.
    keyed_df = df.withColumn("_code", F.col(code_column).cast("binary"))
    return top_per_group(keyed_df, ["_code"], sort_order, 1).drop("position", "_code")


def _first_attributes_per_code(
    panel: DataFrame, code_column: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the first row for each code.

    A panel with ``debt_id`` is pre-aggregated to distinct attributes and their minimum ID, so fewer rows are sorted.
    """
    if "debt_id" in panel.columns:
        panel = panel.groupBy(*columns).agg(F.min("debt_id").alias("debt_id"))
    return _first_row_per_code(panel, code_column).select(*columns)


def country_dimension(panel: DataFrame) -> DataFrame:
    """Return one row per country code, sorted by name, from a panel with or without ``debt_id``."""
    countries_df = _first_attributes_per_code(panel, "country_code", COUNTRIES.names)
    return countries_df.orderBy(F.asc_nulls_last("country_name"), "country_code")


def indicator_dimension(panel: DataFrame) -> DataFrame:
    """Return one row per series code, sorted by name, from a panel with or without ``debt_id``."""
    columns = [STAR_TO_LONG_NAMES.get(name, name) for name in INDICATORS.names]
    indicators_df = _first_attributes_per_code(
        panel, "series_code", columns
    ).withColumnsRenamed(LONG_TO_STAR_NAMES)
    return indicators_df.orderBy("indicator_name", "indicator_code")


def fact_table(panel: DataFrame) -> DataFrame:
    return panel.withColumnsRenamed(LONG_TO_STAR_NAMES).select(*FACTS.names)


def long_table(panel: DataFrame) -> DataFrame:
    return panel.select(*LONG_TABLE_SCHEMA.names)


def build_star(panel: DataFrame) -> Star:
    return Star(country_dimension(panel), indicator_dimension(panel), fact_table(panel))
