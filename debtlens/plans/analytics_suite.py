"""Run all standard analytics queries against the star schema and write their results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from debtlens.config import REPORTING_YEAR
from debtlens.datasets import Star
from debtlens.operators import analytics
from debtlens.schemas import FACTS, MONEY, TEXT, schema_of
from debtlens.session import run_concurrently
from debtlens.sources.storage import (
    join_path,
    materialize,
    save_table,
    create_small_dataframe,
)
from debtlens.sources.warehouse import create_top_countries_view, read_catalog_star

_CONTROL_TOTAL_TYPE = DecimalType(38, MONEY.scale)
_RESULT_SUMMARY_SCHEMA = schema_of(
    query_name=TEXT, row_count=LongType(), control_total=_CONTROL_TOTAL_TYPE
)

FULL_TABLE_QUERIES = (
    analytics.distinct_country_names,
    analytics.distinct_indicator_names,
    analytics.star_row_counts,
    analytics.first_records,
    analytics.records_per_country,
)
DEBT_HISTORY_QUERIES = (
    analytics.average_per_country,
    analytics.range_per_country,
    analytics.cumulative_per_country,
)
SINGLE_YEAR_QUERIES = (
    analytics.rank_countries,
    analytics.top_countries_per_indicator,
    analytics.global_total,
    analytics.records_above_threshold,
    analytics.value_statistics,
    analytics.total_per_country,
    analytics.highest_countries,
    analytics.lowest_country,
    analytics.total_per_indicator,
    analytics.highest_indicator,
    analytics.top_indicators,
    analytics.total_per_country_indicator,
    analytics.indicators_per_country,
    analytics.countries_above_average,
    analytics.country_shares,
    analytics.top_countries_view,
    analytics.debt_categories,
    analytics.indicators_above_average,
    analytics.major_contributors,
    analytics.dominant_indicator,
)


class _YearInFocus(Star):
    """A star schema filtered to one year, with the joins and aggregates shared across queries materialized once."""

    def __init__(self, star: Star, year: int) -> None:
        countries = star.countries.select(
            "country_code", "country_name", "region", F.lit(True).alias("is_known")
        )
        is_total = (F.col("indicator_code") == star.total_code).cast("int")
        enriched = (
            star.facts_of(year)
            .join(countries, "country_code", "left")
            .withColumn("is_total", is_total)
        )
        self._named = materialize(enriched, partition_by=["is_total"])
        super().__init__(
            star.countries,
            star.indicators,
            self._named.select(*FACTS.names),
            star.total_code,
        )
        self._sums = materialize(super().indicator_sums(year))

    def total_debt(self, year: int | None = None) -> DataFrame:
        return self._named.filter("is_total = 1").select(*FACTS.names)

    def country_facts(self, year: int) -> DataFrame:
        return self._named.filter("is_known")

    def country_debt(self, year: int | None = None) -> DataFrame:
        return self._named.filter("is_known AND is_total = 1")

    def indicator_sums(self, year: int) -> DataFrame:
        return self._sums


def run_suite(star: Star, output_dir: str, year: int = REPORTING_YEAR) -> DataFrame:
    """Write each query's full result to ``<query_name>.parquet`` and return a summary of the output.

    The summary has each result's ``row_count`` and ``control_total``, the sum of all its decimal columns of scale 4.
    All queries see the same snapshot of the tables: the files listed when ``star`` was read.
    """
    return _write_query_results(
        star.facts.sparkSession, _build_queries(star, year), output_dir
    )


def run_suite_on_database(
    spark: SparkSession, database: str, output_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Like ``run_suite``, for a loaded database. The top ten countries are read through a view created there."""
    queries = _build_queries(read_catalog_star(spark, database), year)
    queries[analytics.top_countries_view.__name__] = partial(
        create_top_countries_view, spark, database, year
    )
    return _write_query_results(spark, queries, output_dir)


def _build_queries(star: Star, year: int) -> dict[str, Callable[[], DataFrame]]:
    """Map query names to callables, first materializing the reporting-year and total-debt facts that most use."""
    tasks = {
        "year": partial(_YearInFocus, star, year),
        "debt": partial(materialize, star.total_debt()),
    }
    single_year_star, debt = run_concurrently(star.facts.sparkSession, tasks).values()
    queries = [
        *(partial(query, star.with_facts(debt)) for query in DEBT_HISTORY_QUERIES),
        *(partial(query, star) for query in FULL_TABLE_QUERIES),
        *(partial(query, single_year_star, year) for query in SINGLE_YEAR_QUERIES),
    ]
    return {query.func.__name__: query for query in queries}


def _write_query_results(
    spark: SparkSession, queries: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    def write_result(name: str) -> dict:
        result = save_table(queries[name](), join_path(output_dir, f"{name}.parquet"))
        amount_cols = [
            column
            for column, dtype in result.dtypes
            if dtype.endswith(f",{MONEY.scale})")
        ]
        sums = F.array_compact(
            F.array(*map(F.sum, amount_cols), F.lit(None).cast(_CONTROL_TOTAL_TYPE))
        )
        control_total = F.aggregate(
            sums,
            F.lit(None).cast(_CONTROL_TOTAL_TYPE),
            lambda acc, x: F.zeroifnull(acc) + x,
        )
        return dict(
            zip(
                _RESULT_SUMMARY_SCHEMA.names,
                (name, *result.agg(F.count("*"), control_total).first()),
            )
        )

    result_summaries = run_concurrently(
        spark, {name: partial(write_result, name) for name in queries}
    )
    return create_small_dataframe(
        spark, list(result_summaries.values()), _RESULT_SUMMARY_SCHEMA
    )
