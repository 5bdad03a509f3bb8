"""Dataset containers used by the jobs: a raw release, a staged load and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import TOTAL_DEBT_CODE
from debtlens.schemas import (
    COUNTRIES,
    FACTS,
    INDICATORS,
    LONG_TABLE_SCHEMA,
    STAR_TO_LONG_NAMES,
    VALUE,
    TableSpec,
)
from debtlens.sources.storage import materialize


@dataclass(frozen=True)
class Release:
    """A raw release: the wide-format export and its two metadata tables, with all columns as strings."""

    wide: DataFrame
    country_meta: DataFrame
    series_meta: DataFrame


@dataclass(frozen=True)
class StagedLoad:
    """String-typed staging tables for the star schema, before constraint validation."""

    countries: DataFrame
    indicators: DataFrame
    facts: DataFrame

    def dimensions(self) -> list[tuple[TableSpec, DataFrame]]:
        return [(COUNTRIES, self.countries), (INDICATORS, self.indicators)]

    def tables(self) -> list[tuple[TableSpec, DataFrame]]:
        return [*self.dimensions(), (FACTS, self.facts)]


@dataclass
class Star:
    """Star schema with a typed fact table and two dimension tables, each with a unique key.

    The joins have no broadcast hint because the country dimension grows with the data. Spark
    broadcasts a dimension if its runtime size allows, and otherwise uses a shuffle join and splits
    skewed partitions.
    """

    countries: DataFrame
    indicators: DataFrame
    facts: DataFrame
    total_code: str = TOTAL_DEBT_CODE

    def with_facts(self, facts_df: DataFrame) -> Star:
        """Return a copy with the fact table replaced."""
        return Star(self.countries, self.indicators, facts_df, self.total_code)

    def facts_of(self, year: int) -> DataFrame:
        """Return the facts for the given year, across all indicators."""
        return self.facts.filter(F.col("year") == year)

    def total_debt(self, year: int | None = None) -> DataFrame:
        """Return the total-debt facts, optionally filtered by year."""
        facts_df = self.facts if year is None else self.facts_of(year)
        return facts_df.filter(F.col("indicator_code") == self.total_code)

    def with_country(self, df: DataFrame) -> DataFrame:
        """Join the country dimension, dropping unmatched rows."""
        return df.join(self.countries, "country_code")

    def with_indicator(self, df: DataFrame) -> DataFrame:
        """Join the indicator dimension, dropping unmatched rows."""
        return df.join(self.indicators, "indicator_code")

    def with_dimensions(self, df: DataFrame) -> DataFrame:
        """Join both dimensions, with indicators last to avoid shuffling their long text columns."""
        return self.with_indicator(self.with_country(df))

    def of_known_countries(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a match in the country dimension, without adding its columns.

        Finds the distinct unmatched country codes and anti-joins against them. There are few
        unless the data is corrupt, so Spark can broadcast them based on their measured size.
        """
        unmatched_codes_df = (
            df.select("country_code")
            .distinct()
            .join(self.countries, "country_code", "left_anti")
        )
        return df.join(materialize(unmatched_codes_df), "country_code", "left_anti")

    def of_known_indicators(self, df: DataFrame) -> DataFrame:
        return df.join(self.indicators, "indicator_code", "left_semi")

    def country_facts(self, year: int) -> DataFrame:
        """Return the given year's facts joined with the country dimension."""
        return self.with_country(self.facts_of(year))

    def indicator_sums(self, year: int) -> DataFrame:
        """Return the sum and row count (``rows``) per indicator code for the given year."""
        return (
            self.facts_of(year)
            .groupBy("indicator_code")
            .agg(F.sum(VALUE).alias(VALUE), F.count("*").alias("rows"))
        )

    def country_debt(self, year: int | None = None) -> DataFrame:
        """Return the total-debt facts joined with the country dimension."""
        return self.with_country(self.total_debt(year))

    def debt_per_country(self, year: int | None = None) -> DataFrame:
        """Like ``country_debt``, but aggregated to one row per country before the join."""
        return self.with_country(
            self.total_debt(year).groupBy("country_code").agg(F.sum(VALUE).alias(VALUE))
        )

    def long_table(self) -> DataFrame:
        """Build the denormalized table used by the dashboard and the report."""
        joined_df = self.with_dimensions(self.facts)
        return joined_df.withColumnsRenamed(STAR_TO_LONG_NAMES).select(
            *LONG_TABLE_SCHEMA.names
        )
