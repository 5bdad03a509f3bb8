"""A yearly debt index adjusted for countries entering or leaving the panel.

Fits the two-way fixed effects model ``ln(amount) = country effect + year effect`` by least squares.
Demeaning each country's log amounts removes the country effects, leaving one equation per year.
Spark aggregates the coefficients; the system size depends only on the number of years, not countries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from debtlens.operators.history import country_amounts
from debtlens.schemas import VALUE, YEAR, schema_of
from debtlens.sources.storage import create_small_dataframe

_SCHEMA = schema_of(year=YEAR, country_count=LongType(), debt_index=DoubleType())


def compute_coverage_adjusted_trend(debt: DataFrame) -> DataFrame:
    """Compute a yearly index from positive total-debt amounts, with the earliest year as the base (100).

    The index is null for years not connected to the base year through a chain of shared countries.
    """
    year_pairs = _build_normal_equations(debt).collect()
    years = sorted({pair.year for pair in year_pairs})
    year_index = {year: index for index, year in enumerate(years)}
    overlap = np.zeros((len(years), len(years)))
    country_counts = np.zeros(len(years))
    deviation = np.zeros(len(years))
    for pair in year_pairs:
        overlap[year_index[pair.year], year_index[pair.other_year]] = pair.overlap
        if pair.year == pair.other_year:
            country_counts[year_index[pair.year]], deviation[year_index[pair.year]] = (
                pair.countries,
                pair.deviation,
            )

    effects = (
        _solve_year_effects(np.diag(country_counts) - overlap, deviation)
        if years
        else []
    )
    rows = [
        {
            "year": year,
            "country_count": int(count),
            "debt_index": None if np.isnan(effect) else 100 * np.exp(effect),
        }
        for year, count, effect in zip(years, country_counts, effects)
    ]
    return create_small_dataframe(debt.sparkSession, rows, _SCHEMA)


def _build_normal_equations(debt: DataFrame) -> DataFrame:
    """Aggregate the normal equation terms over shared countries, returning one row per overlapping year pair.

    Countries with the same reporting years are pre-aggregated before exploding into year pairs.
    """
    log_amounts = (
        country_amounts(debt).filter(F.col(VALUE) > 0).withColumn("log", F.ln(VALUE))
    )
    per_country = log_amounts.groupBy("country_code").agg(
        F.sort_array(F.collect_list(F.struct("year", "log"))).alias("history"),
        F.avg("log").alias("mean"),
    )
    per_pattern = (
        per_country.select(
            F.col("history.year").alias("years"), "mean", F.inline("history")
        )
        .groupBy("years", "year")
        .agg(
            F.count("*").alias("countries"),
            F.sum(F.col("log") - F.col("mean")).alias("deviation"),
        )
    )
    return (
        per_pattern.withColumn("other_year", F.explode("years"))
        .groupBy("year", "other_year")
        .agg(
            F.sum(F.col("countries") / F.size("years")).alias("overlap"),
            F.sum("countries").alias("countries"),
            F.sum("deviation").alias("deviation"),
        )
    )


def _solve_year_effects(matrix: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Solve for the year effects with the first year fixed at zero. Years not connected to it are NaN."""
    connected = np.arange(len(deviation)) == 0
    for _ in deviation:
        connected |= (matrix[connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], deviation[free_indices]
    )
    return effects
