"""Queries on the raw release tables: ``debt_wide``, ``country_meta`` and ``series_meta``.

Queries that write results use ``output_dir``, which defaults to a new temporary directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import END_YEAR, REPORTING_YEAR, START_YEAR
from debtlens.functions.text import null_if_empty
from debtlens.operators import cleaning, creditors, dimensions, identity
from debtlens.plans.release import audit_release, process_release, publish_profile
from debtlens.plans.report import process_release_and_report
from debtlens.schemas import COUNTRY_ATTRIBUTES, SERIES_ATTRIBUTES
from debtlens.sources.storage import join_path, new_temp_path, require_path
from debtlens.sources.tables import COUNTRY_META, WIDE, read_raw, read_release
from debtlens.streaming.base import read_stream
from debtlens.streaming.panel import PanelStream

_CODES = ["country_code", "counterpart_area_code", "series_code"]


def process_debt_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long table, star schema, four summaries and data quality profile; return one row per output."""
    return process_release(
        read_release(spark, data_dir), output_dir or new_temp_path(spark, "release")
    ).outputs


def report_from_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Process the release and build the report for ``year`` from the output files.

    Returns the report tables with empty strings converted to null.
    """
    output_path = output_dir or new_temp_path(spark, "release")
    tables_df = process_release_and_report(
        read_release(spark, data_dir), output_path, start_year, end_year, year
    ).tables
    return tables_df.withColumns(
        {name: null_if_empty(name) for name in ("label", "detail", "value")}
    )


def clean_debt_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per debt observation, with a surrogate key, metadata and measure type."""
    return cleaning.build_clean_panel(read_release(spark, data_dir))


def build_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from each country's earliest observation."""
    return dimensions.country_dimension(
        dimensions.earliest_observations(read_release(spark, data_dir))
    )


def build_indicator_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator dimension from the earliest observation of each series."""
    return dimensions.indicator_dimension(
        dimensions.earliest_observations(read_release(spark, data_dir))
    )


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's fact table from the cleaned observations."""
    return dimensions.fact_table(clean_debt_panel(spark, data_dir))


def build_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's denormalised long table from the cleaned observations."""
    return dimensions.long_table(clean_debt_panel(spark, data_dir))


def quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON profile of the row counts after each cleaning stage and read it back."""
    return publish_profile(
        read_release(spark, data_dir), output_dir or new_temp_path(spark, "profile")
    )


def clean_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert missing-value markers to null, trim whitespace and deduplicate the wide table."""
    return cleaning.normalize_and_deduplicate(read_raw(spark, data_dir))


def select_debt_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed all-creditor rows for debt series in current US dollars, without deduplicating."""
    return cleaning.filter_debt_series(cleaning.trim_cells(read_raw(spark, data_dir)))


def classify_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure type and row count for each series in the wide table."""
    return cleaning.summarize_series_measures(read_raw(spark, data_dir))


def unpivot_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year columns into one typed row per numeric value, for all counterparts and series."""
    wide_df = read_raw(spark, data_dir)
    return cleaning.unpivot_years(
        cleaning.trim_cells(wide_df), _CODES, cleaning.get_available_years(wide_df)
    )


def enrich_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw row's codes to the country and series metadata, keeping only debtors with a region."""
    release = read_release(spark, data_dir)
    codes_df = cleaning.normalize_cells(release.wide.select(*_CODES))
    enriched_df = cleaning.enrich(codes_df, release.country_meta, release.series_meta)
    return enriched_df.select(*_CODES, *COUNTRY_ATTRIBUTES, *SERIES_ATTRIBUTES)


def dropped_rows_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw rows by cleaning outcome (kept, or the drop reason) and write the rows for review."""
    return audit_release(
        read_release(spark, data_dir), output_dir or new_temp_path(spark, "audit")
    )


def stream_clean_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the wide table as a file stream and return the cleaned observations without surrogate keys."""
    release = read_release(spark, data_dir)
    years = cleaning.get_available_years(release.wide)
    schema = spark.read.parquet(
        require_path(
            spark, join_path(data_dir, f"{WIDE}.parquet"), "the table to stream"
        )
    ).schema
    job = PanelStream(
        release.country_meta,
        release.series_meta,
        years,
        output_dir or new_temp_path(spark, "panel"),
    )
    return job.catch_up(read_stream(spark, data_dir, WIDE, schema))


def reconcile_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each all-creditor total against the sum over individual creditors."""
    return creditors.reconcile_counterparts(read_raw(spark, data_dir))


def creditor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creditor's annual claims, largest debtor and, if it is also a debtor, net position."""
    return creditors.compute_creditor_positions(
        read_raw(spark, data_dir), read_raw(spark, data_dir, COUNTRY_META)
    )


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country codes linked by shared names, which reports keyed on name would conflate."""
    return identity.resolve_country_identities(read_raw(spark, data_dir))
