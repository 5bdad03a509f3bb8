"""Precompute the dashboard panels so that a front end only needs to look up rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import REPORTING_YEAR, TOTAL_DEBT_CODE
from debtlens.datasets import Star
from debtlens.operators import dashboard
from debtlens.operators.summaries import COUNTRY_DEBT_COLUMNS
from debtlens.session import run_concurrently
from debtlens.sources.storage import join_path, materialize, save_table

# Only the detail panel has one row per observation. Partition it by year so that reads can prune other years.
_PARTITION_COLUMNS = {"detail": ["year"]}


def refresh_from_star(
    star: Star, output_dir: str, preferred_year: int = REPORTING_YEAR
) -> dict[str, DataFrame]:
    """Write each panel to ``<panel>.parquet`` for all filter selections and return the saved panels."""
    debt = star.with_dimensions(star.total_debt())
    return _write_panels(
        debt, dashboard.build_cube_from_star(star), output_dir, preferred_year
    )


def refresh_from_long_table(
    long_df: DataFrame,
    output_dir: str,
    preferred_year: int = REPORTING_YEAR,
    total_code: str = TOTAL_DEBT_CODE,
) -> dict[str, DataFrame]:
    """Write the same panels as ``refresh_from_star``, using the long table of a processed release."""
    debt = long_df.filter(F.col("series_code") == total_code)
    return _write_panels(
        debt, dashboard.build_cube_from_long_table(long_df), output_dir, preferred_year
    )


def _write_panels(
    debt: DataFrame, cells: DataFrame, output_dir: str, preferred_year: int
) -> dict[str, DataFrame]:
    """Write all panels, materializing both inputs first so that the observations are scanned only twice."""
    spark = debt.sparkSession
    inputs = {"debt": debt.select("debt_id", *COUNTRY_DEBT_COLUMNS), "cells": cells}
    debt, cells = run_concurrently(
        spark, {name: partial(materialize, df) for name, df in inputs.items()}
    ).values()
    panel_builders = {
        "kpis": partial(dashboard.all_kpis, debt, cells),
        "filter_options": partial(dashboard.filter_options, cells, preferred_year),
        "top_countries": partial(dashboard.top_countries, debt),
        "top_indicators": partial(dashboard.top_indicators, cells),
        "trend_country_options": partial(dashboard.trend_country_options, debt),
        "country_trends": partial(dashboard.country_trends, debt),
        "region_totals": partial(dashboard.region_totals, debt),
        "detail": partial(dashboard.detail, debt),
    }

    def write_panel(name: str, build_panel: Callable[[], DataFrame]) -> DataFrame:
        return save_table(
            build_panel(),
            join_path(output_dir, f"{name}.parquet"),
            _PARTITION_COLUMNS.get(name, ()),
        )

    return run_concurrently(
        spark,
        {
            name: partial(write_panel, name, builder)
            for name, builder in panel_builders.items()
        },
    )
