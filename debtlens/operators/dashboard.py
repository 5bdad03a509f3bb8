"""Queries for the dashboard's filters, KPIs and panels.

Panels read one of two inputs: ``debt``, the total-debt rows for all years joined with country
attributes, or ``cells``, the cube aggregated by year, region and series. Given a ``Selection``, a panel
is computed for that selection; otherwise it is computed for all selections in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import ALL, REPORTING_YEAR
from debtlens.datasets import Star
from debtlens.functions.formatting import format_billions, count_text
from debtlens.functions.numbers import to_billions, percent, sum_or_zero
from debtlens.functions.text import unknown_if_empty
from debtlens.operators.ordering import largest_per_group, median_per_group
from debtlens.operators.scalars import with_scalar_columns
from debtlens.operators.summaries import COUNTRY_DEBT_COLUMNS, totals_by
from debtlens.schemas import MONEY_SUM, STAR_TO_LONG_NAMES, VALUE, YEAR
from debtlens.sources.storage import materialize, create_small_dataframe

_CUBE_DIMENSIONS = ["year", "region", "series_code", "series_name", "measure_type"]
_YEAR_REGION_KEYS = ["year", "selected_region"]
_SELECTION_KEYS = [*_YEAR_REGION_KEYS, "selected_measure"]


@dataclass(frozen=True)
class Selection:
    """The filters selected by a user. The measure filter does not affect total-debt metrics."""

    year: int = REPORTING_YEAR
    region: str = ALL
    measure: str = ALL


def fill_unknown(rows: DataFrame) -> DataFrame:
    """Label null and empty regions and income groups as unknown."""
    return rows.withColumns(
        {
            name: unknown_if_empty(name)
            for name in ("region", "income_group")
            if name in rows.columns
        }
    )


def build_cube_from_long_table(long_df: DataFrame) -> DataFrame:
    return (
        fill_unknown(long_df).groupBy(*_CUBE_DIMENSIONS).agg(F.sum(VALUE).alias(VALUE))
    )


def build_cube_from_star(star: Star) -> DataFrame:
    """Build the cube from the star schema, aggregating by code before joining the indicator attributes."""
    regions_df = fill_unknown(star.countries.select("country_code", "region"))
    grouped_facts = star.facts.join(regions_df, "country_code").groupBy(
        "year", "region", "indicator_code"
    )
    enriched_df = star.with_indicator(grouped_facts.agg(F.sum(VALUE).alias(VALUE)))
    return enriched_df.withColumnsRenamed(STAR_TO_LONG_NAMES).select(
        *_CUBE_DIMENSIONS, VALUE
    )


def build_facets_from_star(star: Star) -> DataFrame:
    """Return rows covering every year, region and measure type in the star's long table, but not every combination.

    Facts are aggregated to one row per country before the join with the country dimension.
    """
    grouped_facts = star.with_indicator(star.facts).groupBy("country_code")
    facets_df = grouped_facts.agg(
        *(F.collect_set(name).alias(name) for name in ("year", "measure_type"))
    )
    return star.with_country(facets_df).select(
        "region", F.inline(F.arrays_zip("year", "measure_type"))
    )


def _matching_filter_options(column: str) -> Column:
    """Return the filter options a row matches: ``ALL`` and the column's value, if not null."""
    return F.array_distinct(F.array(F.lit(ALL), F.coalesce(column, F.lit(ALL))))


def _filter_or_explode(
    rows: DataFrame, column: str, output_column: str, filter_value: str | None
) -> DataFrame:
    """Filter rows by ``filter_value`` or, if it is None, explode to one row per matching filter option."""
    if filter_value is None:
        return rows.withColumn(
            output_column, F.explode(_matching_filter_options(column))
        )
    filtered_df = (
        rows if filter_value == ALL else rows.filter(F.col(column) == filter_value)
    )
    return filtered_df.withColumn(output_column, F.lit(filter_value))


def _slice_by_region(rows: DataFrame, selection: Selection | None) -> DataFrame:
    return _filter_or_explode(
        fill_unknown(rows),
        "region",
        "selected_region",
        selection and (selection.region or ALL),
    )


def _slice_by_year_and_region(
    rows: DataFrame, selection: Selection | None
) -> DataFrame:
    return _slice_by_region(
        rows.filter(F.col("year") == selection.year) if selection else rows, selection
    )


def _slice_by_selection(rows: DataFrame, selection: Selection | None) -> DataFrame:
    measure = selection and (selection.measure or ALL)
    return _filter_or_explode(
        _slice_by_year_and_region(rows, selection),
        "measure_type",
        "selected_measure",
        measure,
    )


def filter_options(rows: DataFrame, preferred_year: int = REPORTING_YEAR) -> DataFrame:
    """Return the distinct years, regions and measure types in a long table or cube, in menu order.

    Region and measure type default to ``ALL``. Year defaults to ``preferred_year``, falling back to the latest.
    """
    facets_df = fill_unknown(rows.select("year", "region", "measure_type").distinct())
    values_df = facets_df.withColumn("year", F.col("year").cast("string")).unpivot(
        [], None, "facet", "option_value"
    )
    no_filter_options = [
        {"facet": facet, "option_value": ALL} for facet in ("region", "measure_type")
    ]
    options_df = (
        values_df.dropna()
        .union(
            create_small_dataframe(
                rows.sparkSession, no_filter_options, values_df.schema
            )
        )
        .distinct()
    )
    year = F.when(F.col("facet") == "year", F.col("option_value").try_cast("int"))
    is_all = F.col("option_value") == ALL
    menu_order = [is_all.desc(), year.desc(), "option_value"]
    facet_window = Window.partitionBy("facet")
    return options_df.select(
        "facet",
        F.row_number().over(facet_window.orderBy(*menu_order)).alias("position"),
        "option_value",
        (
            F.row_number().over(
                facet_window.orderBy((year == preferred_year).desc(), *menu_order)
            )
            == 1
        ).alias("is_default"),
    ).orderBy("facet", "position")


def filter_observations(long_df: DataFrame, selection: Selection) -> DataFrame:
    """Return the long-table rows that match the selection."""
    return _slice_by_selection(long_df, selection).select(*long_df.columns)


def total_debt(debt: DataFrame, selection: Selection) -> DataFrame:
    """Return the total-debt rows for the selected year and region."""
    return _slice_by_year_and_region(debt, selection).select(*debt.columns)


def detail(debt: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Return the detail table, largest debt first per year. Without a selection, callers filter by year and region."""
    detail_df = total_debt(debt, selection) if selection else fill_unknown(debt)
    return detail_df.orderBy("year", F.desc(VALUE), "debt_id").select(
        *COUNTRY_DEBT_COLUMNS
    )


def _debt_aggregates() -> list[Column]:
    return [
        sum_or_zero(VALUE).alias("total_external_debt_usd"),
        F.count_distinct("country_code").alias("country_count"),
    ]


def _indicator_count() -> Column:
    return F.count_distinct("series_code").alias("indicator_count")


def _compute_median_debt(selected_debt_df: DataFrame) -> DataFrame:
    return median_per_group(
        selected_debt_df, _YEAR_REGION_KEYS, VALUE, "debt_id", "median_country_debt_usd"
    )


def compute_kpis(debt: DataFrame, cells: DataFrame, selection: Selection) -> DataFrame:
    """Return one row with the selection's four KPIs, as numbers and as formatted strings."""
    columns = [*_YEAR_REGION_KEYS, "country_code", "debt_id", VALUE]
    selected_debt_df = materialize(
        _slice_by_year_and_region(debt, selection).select(*columns)
    )
    kpis_df = with_scalar_columns(
        selected_debt_df.agg(*_debt_aggregates()),
        _slice_by_selection(cells, selection).agg(_indicator_count()),
        _compute_median_debt(selected_debt_df).select("median_country_debt_usd"),
    )
    return kpis_df.withColumns(
        {
            "total_text": format_billions(
                to_billions(F.col("total_external_debt_usd")), 1
            ),
            "countries_text": count_text("country_count"),
            "indicators_text": count_text("indicator_count"),
            "median_text": format_billions(
                to_billions(F.col("median_country_debt_usd")), 1
            ),
        }
    )


def _all_selections(cells: DataFrame) -> DataFrame:
    """Return every combination of filter options, including those with no matching rows."""
    measures_df = cells.select(
        "year", F.explode(_matching_filter_options("measure_type")).alias("measure")
    )
    options_df = measures_df.agg(
        F.collect_set("year").alias("years"), F.collect_set("measure").alias("measures")
    )
    regions_df = cells.select(
        F.explode(_matching_filter_options("region")).alias("selected_region")
    ).distinct()
    region_years_df = with_scalar_columns(regions_df, options_df).withColumn(
        "year", F.explode("years")
    )
    return region_years_df.select(
        *_YEAR_REGION_KEYS, F.explode("measures").alias("selected_measure")
    )


def all_kpis(debt: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the four KPIs for every selection. The median is exact."""
    selected_debt_df = _slice_by_year_and_region(debt, None)
    indicator_counts_df = (
        _slice_by_selection(cells, None)
        .groupBy(*_SELECTION_KEYS)
        .agg(_indicator_count())
    )
    kpis_df = (
        _all_selections(cells)
        .join(
            selected_debt_df.groupBy(*_YEAR_REGION_KEYS).agg(*_debt_aggregates()),
            _YEAR_REGION_KEYS,
            "left",
        )
        .join(_compute_median_debt(selected_debt_df), _YEAR_REGION_KEYS, "left")
        .join(indicator_counts_df, _SELECTION_KEYS, "left")
    )
    return kpis_df.select(
        "year",
        F.col("selected_region").alias("region"),
        F.col("selected_measure").alias("measure_type"),
        F.zeroifnull("total_external_debt_usd")
        .cast(MONEY_SUM)
        .alias("total_external_debt_usd"),
        F.zeroifnull("country_count").alias("country_count"),
        F.zeroifnull("indicator_count").alias("indicator_count"),
        "median_country_debt_usd",
    )


def top_countries(
    debt: DataFrame, selection: Selection | None = None, k: int = 15
) -> DataFrame:
    """Return the top ``k`` total-debt rows per selected year and region, breaking ties by lowest ``debt_id``."""
    top_df = largest_per_group(
        _slice_by_year_and_region(debt, selection),
        _YEAR_REGION_KEYS,
        VALUE,
        ["debt_id"],
        k,
    )
    return top_df.select(
        *_YEAR_REGION_KEYS,
        "position",
        "country_name",
        "region",
        VALUE,
        "value_billions_usd",
    )


def top_indicators(
    cells: DataFrame, selection: Selection | None = None, k: int = 12
) -> DataFrame:
    """Sum by series name and measure type and return the top ``k`` totals for each selection."""
    totals_df = totals_by(
        _slice_by_selection(cells, selection),
        *_SELECTION_KEYS,
        "series_name",
        "measure_type",
    )
    top_df = largest_per_group(
        totals_df, _SELECTION_KEYS, VALUE, ["series_name", "measure_type"], k
    )
    return top_df.select(
        *_SELECTION_KEYS,
        "position",
        "series_name",
        "measure_type",
        VALUE,
        "value_billions_usd",
    )


def trend_country_options(
    debt: DataFrame, selection: Selection | None = None
) -> DataFrame:
    """Return the names of countries that report total debt in any year, per selected region."""
    country_names_df = (
        _slice_by_region(debt, selection)
        .select("selected_region", "country_name")
        .distinct()
    )
    return country_names_df.orderBy("selected_region", "country_name")


def default_trend_countries(
    debt: DataFrame, selection: Selection | None = None, k: int = 5
) -> DataFrame:
    """Return the trend chart's default countries: the distinct names in the selection's top ``k`` rows."""
    country_names_df = (
        top_countries(debt, selection, k)
        .select(*_YEAR_REGION_KEYS, "country_name")
        .distinct()
    )
    return country_names_df.orderBy(*country_names_df.columns).withColumnRenamed(
        "year", "selected_year"
    )


def country_trends(
    debt: DataFrame,
    selection: Selection | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Return the debt time series for the given country names within the selected region.

    ``countries`` overrides the default countries; an empty list returns no rows.
    """
    if countries is None:
        country_debt_df = fill_unknown(debt).join(
            materialize(default_trend_countries(debt, selection)), "country_name"
        )
        trends_df = country_debt_df.filter(
            F.array_contains(
                _matching_filter_options("region"), F.col("selected_region")
            )
        )
    else:
        years = (
            F.array(F.lit(selection.year).cast(YEAR))
            if selection
            else debt.agg(F.collect_set("year")).scalar()
        )
        country_debt_df = _slice_by_region(
            debt.filter(F.col("country_name").isin(list(countries))), selection
        )
        trends_df = country_debt_df.withColumn("years", years).withColumn(
            "selected_year", F.explode("years")
        )
    return trends_df.select(
        "selected_year", "selected_region", "country_name", "year", "value_billions_usd"
    )


def region_totals(debt: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Return each region's total debt and share of the displayed total per year, largest first."""
    totals_df = totals_by(
        total_debt(debt, selection) if selection else fill_unknown(debt),
        "year",
        "region",
    )
    share = percent(F.col(VALUE), F.sum(VALUE).over(Window.partitionBy("year")))
    return totals_df.withColumn("share_pct", share).orderBy(
        "year", F.desc(VALUE), "region"
    )
