"""Compute all dashboard panels on demand for a single filter selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from debtlens.config import ALL, REPORTING_YEAR
from debtlens.datasets import Star
from debtlens.operators import dashboard
from debtlens.operators.summaries import COUNTRY_DEBT_COLUMNS
from debtlens.schemas import TEXT, VALUE, YEAR, schema_of
from debtlens.session import run_concurrently
from debtlens.sources.storage import materialize, create_small_dataframe

PAGE_SCHEMA = schema_of(
    panel=TEXT,
    position=IntegerType(),
    label=TEXT,
    category=TEXT,
    year=YEAR,
    value=DoubleType(),
)

_KPI_COLUMNS = [
    "total_external_debt_usd",
    "country_count",
    "indicator_count",
    "median_country_debt_usd",
]


def build_dashboard_page(
    star: Star,
    year: int | None = None,
    region: str = ALL,
    measure: str = ALL,
    trend_countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per panel entry, using only observations that match both dimension tables.

    ``year`` defaults to the reporting year, falling back to the latest available year. If it is omitted
    and there are no observations, the result is empty. ``region`` filters every panel, while ``measure``
    filters only the indicator metrics.
    """
    spark = star.facts.sparkSession
    year = _get_default_year(star) if year is None else year
    if year is None:
        return create_small_dataframe(spark, [], PAGE_SCHEMA)
    selection = dashboard.Selection(year, region, measure)
    debt_history = star.of_known_indicators(star.country_debt()).select(
        "debt_id", *COUNTRY_DEBT_COLUMNS
    )
    inputs = {
        "debt": debt_history,
        "cells": dashboard.build_cube_from_star(star.with_facts(star.facts_of(year))),
    }
    debt, cells = run_concurrently(
        spark, {name: partial(materialize, df) for name, df in inputs.items()}
    ).values()

    kpis = dashboard.compute_kpis(debt, cells, selection).select(
        *(F.col(name).cast("double") for name in _KPI_COLUMNS)
    )
    trend = dashboard.country_trends(debt, selection, trend_countries)
    country_renames = {"country_name": "label", "region": "category", VALUE: "value"}
    series_renames = {
        "series_name": "label",
        "measure_type": "category",
        VALUE: "value",
    }
    panels = {
        "kpis": kpis.unpivot([], None, "label", "value"),
        "top_countries": dashboard.top_countries(debt, selection).withColumnsRenamed(
            country_renames
        ),
        "top_indicators": dashboard.top_indicators(cells, selection).withColumnsRenamed(
            series_renames
        ),
        "trend": trend.withColumnsRenamed(
            {"country_name": "label", "value_billions_usd": "value"}
        ),
        "trend_options": dashboard.trend_country_options(
            debt, selection
        ).withColumnsRenamed(country_renames),
        "regions": dashboard.region_totals(debt, selection).withColumnsRenamed(
            {"region": "label", VALUE: "value"}
        ),
        "detail": dashboard.total_debt(debt, selection).withColumnsRenamed(
            country_renames
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (
            _conform_to_page_schema(df, panel=name, year=year)
            for name, df in panels.items()
        ),
    )


def _get_default_year(star: Star) -> int | None:
    matched_facts = star.of_known_countries(star.of_known_indicators(star.facts))
    return matched_facts.agg(
        F.max_by("year", F.struct(F.col("year") == REPORTING_YEAR, "year"))
    ).first()[0]


def _conform_to_page_schema(df: DataFrame, **defaults) -> DataFrame:
    """Select and cast columns to ``PAGE_SCHEMA``, filling missing columns from ``defaults`` or with null."""
    columns = (
        F.col(name) if name in df.columns else F.lit(defaults.get(name))
        for name in PAGE_SCHEMA.names
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, PAGE_SCHEMA)
        )
    )
