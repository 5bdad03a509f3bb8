"""Queries on ``export_files``, which holds the raw, unparsed CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.datasets import Release
from debtlens.operators import cleaning, deliveries, quality
from debtlens.sources.tables import (
    COUNTRY_META,
    SERIES_META,
    read_deliveries,
    read_raw,
    read_release,
)


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files with a valid header into one wide table."""
    return deliveries.parse_files(read_deliveries(spark, data_dir))


def validate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested years are present and which identifier columns are missing in each file."""
    return deliveries.validate_headers(read_deliveries(spark, data_dir))


def snake_case_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its snake_case column name and flag name collisions."""
    return deliveries.normalize_header_names(read_deliveries(spark, data_dir))


def clean_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned panel with IDs from the delivered files, deduplicating records from redelivered files."""
    return cleaning.build_clean_panel(_read_delivered_release(spark, data_dir))


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivered files against the current release to find added, changed, unchanged and missing observations."""
    return quality.compare_releases(
        read_release(spark, data_dir), _read_delivered_release(spark, data_dir)
    )


def _read_delivered_release(spark: SparkSession, data_dir: str) -> Release:
    metadata = (read_raw(spark, data_dir, name) for name in (COUNTRY_META, SERIES_META))
    return Release(
        deliveries.materialize_export(read_deliveries(spark, data_dir)), *metadata
    )
