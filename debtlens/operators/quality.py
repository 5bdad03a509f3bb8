"""Data quality profiling of raw releases and comparison between releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import END_YEAR, START_YEAR
from debtlens.datasets import Release
from debtlens.functions.measures import is_debt_series
from debtlens.operators import cleaning
from debtlens.operators.scalars import with_scalar_columns
from debtlens.schemas import MONEY_SUM, VALUE
from debtlens.sources.storage import materialize

KEPT = "kept"
STAGES = ("raw_rows", "deduplicated_rows", "filtered_rows")


def count_copies(wide: DataFrame, partition_key: Sequence[str] = ()) -> DataFrame:
    """Normalize and deduplicate the export, recording each row's occurrence count in ``_copies``."""
    return cleaning.deduplicate_with_counts(
        cleaning.normalize_cells(wide), partition_key
    )


def stage_counts() -> list[Column]:
    """Return aggregates over ``count_copies`` output for the raw, deduplicated and filtered row counts."""
    counts = (
        F.zeroifnull(F.sum("_copies")),
        F.count("*"),
        F.count(F.when(cleaning.is_selected(), 1)),
    )
    return [count.alias(stage) for count, stage in zip(counts, STAGES)]


def build_profile(
    counts: DataFrame, wide: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Build the profile from one row of ``STAGES``, ``cleaned_rows``, ``countries`` and ``indicators`` counts."""
    return counts.select(
        *STAGES,
        F.lit(len(wide.columns)).alias("column_count"),
        F.lit(str(years[0])).alias("year_start"),
        F.lit(str(years[-1])).alias("year_end"),
        "cleaned_rows",
        "countries",
        "indicators",
        # Always zero, because a cell without a numeric value produces no observation.
        F.lit(0).cast("long").alias("missing_values_after_cleaning"),
    )


def profile_release(
    release: Release, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Count the rows of a release that remain after each cleaning stage.

    The panel is not built. A single pass aggregates the export by country, counting the numeric
    cells of each wide row. Duplicate metadata rows are applied as weights on those counts.
    """
    years = cleaning.get_available_years(release.wide, start_year, end_year)
    country_weights = (
        cleaning.select_countries_with_region(release.country_meta)
        .groupBy("country_code")
        .count()
    )
    series_weights = (
        cleaning.select_series_attributes(release.series_meta)
        .groupBy("series_code")
        .agg(F.count("*").alias("_weight"))
    )
    value_count = F.when(
        cleaning.is_selected(),
        F.size(F.array_compact(cleaning.parse_year_amounts(years))),
    )
    weighted = (
        count_copies(release.wide)
        .withColumn("_numbers", value_count)
        .join(series_weights, "series_code", "left")
    )
    per_country = weighted.groupBy("country_code").agg(
        *stage_counts(),
        F.expr("sum(_numbers * coalesce(_weight, 1)) AS observations"),
        F.expr("collect_set(if(_numbers > 0, series_code, NULL)) AS series"),
    )
    country_stats = materialize(
        per_country.join(country_weights, "country_code", "left")
    )
    cleaned_count = F.col("observations") * F.col("count")
    totals = country_stats.agg(
        *(F.zeroifnull(F.sum(stage)).alias(stage) for stage in STAGES),
        F.zeroifnull(F.sum(cleaned_count)).alias("cleaned_rows"),
        F.count_if(cleaned_count > 0).alias("countries"),
    )
    series_codes = (
        country_stats.filter(cleaned_count > 0).select(F.explode("series")).distinct()
    )
    return build_profile(
        with_scalar_columns(totals, series_codes.agg(F.count("*").alias("indicators"))),
        release.wide,
        years,
    )


def classify_row_outcomes(
    release: Release, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Label each normalized export row with the first reason it is dropped, or with ``kept``.

    ``row_count`` is the number of raw rows that an output row represents. A row's duplicates are
    collapsed into one ``duplicate`` row, so heavily duplicated rows are never collected in one task.

    A single shuffle by country serves both deduplication and the metadata join. Only rows with
    skewed keys are redistributed first, at the cost of extra shuffles.
    """
    years = cleaning.get_available_years(release.wide, start_year, end_year)
    countries = cleaning.select_country_attributes(release.country_meta)
    region_counts = materialize(
        countries.groupBy("country_code").agg(F.count("region").alias("_regions"))
    )
    outcome = (
        F.when(~cleaning.is_all_creditors().eqNullSafe(True), "other_counterpart")
        .when(~is_debt_series(F.col("series_name")).eqNullSafe(True), "other_series")
        .when(F.isnull(F.array_max(cleaning.parse_year_amounts(years))), "no_values")
        .when(F.isnull("_regions"), "no_metadata")
        .when(F.col("_regions") == 0, "no_region")
        .otherwise(KEPT)
    )
    outcome_entries = F.explode(
        F.create_map(outcome, F.lit(1), F.lit("duplicate"), F.col("_copies") - 1)
    )
    partition_key, is_skewed = cleaning.choose_partition_key(release.wide)
    # Join each branch separately, since a union would lose the partitioning by country.
    non_skewed = count_copies(release.wide.filter(~is_skewed), partition_key).join(
        region_counts, "country_code", "left"
    )
    skewed = count_copies(release.wide.filter(is_skewed)).join(
        region_counts, "country_code", "left"
    )
    combined = non_skewed.unionByName(skewed)
    return combined.select(
        *release.wide.columns, outcome_entries.alias("outcome", "row_count")
    ).filter("row_count > 0")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count raw rows and distinct countries per outcome. The row counts sum to the size of the export."""
    return outcomes.groupBy("outcome").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("country_code").alias("country_count"),
    )


def compare_releases(
    baseline: Release,
    delivered: Release,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Classify every cleaned observation in either release as added, changed, unchanged or not delivered.

    If one side has conflicting amounts, the largest is used and ``is_ambiguous`` is set. Duplicates
    therefore do not affect the result, so neither side is deduplicated or numbered.
    """
    series_key = ["country_code", "series_code"]

    def extract_observations(release: Release, output_col: str) -> DataFrame:
        debt_rows = cleaning.filter_debt_series(
            cleaning.normalize_cells(release.wide)
        ).dropna(subset="series_code")
        country_rows = debt_rows.join(
            cleaning.select_countries_with_region(release.country_meta),
            "country_code",
            "left_semi",
        )
        years = cleaning.get_available_years(release.wide, start_year, end_year)
        return cleaning.unpivot_years(country_rows, series_key, years).select(
            *series_key, "year", F.col(VALUE).alias(output_col)
        )

    old = F.col("release_usd")
    new = F.col("delivered_usd")
    combined = extract_observations(baseline, "release_usd").unionByName(
        extract_observations(delivered, "delivered_usd"), True
    )
    is_ambiguous = F.coalesce(
        (F.min(old) < F.max(old)) | (F.min(new) < F.max(new)), F.lit(False)
    ).alias("is_ambiguous")
    paired = combined.groupBy(*series_key, "year").agg(
        is_ambiguous, F.max(old).alias("release_usd"), F.max(new).alias("delivered_usd")
    )
    status = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "not_delivered")
        .when(old == new, "unchanged")
    )
    change = (new - old).cast(MONEY_SUM).alias("change_usd")
    return paired.select(
        *series_key,
        "year",
        status.otherwise("changed").alias("status"),
        old,
        new,
        change,
        "is_ambiguous",
    )
