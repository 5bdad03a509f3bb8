"""Batch and streaming queries on the ``debt_revisions`` feed.

Queries that write tables use ``output_dir``, which defaults to a new temporary directory in shared
storage. A streaming query restarted with the same directory resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.operators import revisions
from debtlens.plans.revision_merge import merge_revisions
from debtlens.schemas import REVISIONS_SCHEMA
from debtlens.sources.storage import new_temp_path
from debtlens.sources.tables import REVISION_FEED, read_revisions, read_star
from debtlens.streaming.base import read_stream
from debtlens.streaming.revisions import LatestValues, RegionTotals, RevisionActivity


def upsert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all revisions (updates, inserts and deletes) into the fact table and return the written table."""
    output_path = output_dir or new_temp_path(spark, "merge")
    return merge_revisions(
        read_star(spark, data_dir), read_revisions(spark, data_dir), output_path
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision with its version number and validity interval."""
    return revisions.revision_history(read_revisions(spark, data_dir))


def debt_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's global debt as of the end of every month in which a revision to it arrived."""
    return revisions.debt_vintages(
        read_star(spark, data_dir), read_revisions(spark, data_dir)
    )


def revisions_in_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that appear to be reported in thousands of dollars, for review before a merge."""
    return revisions.detect_unit_errors(
        read_star(spark, data_dir).facts, read_revisions(spark, data_dir)
    )


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the latest value for each revised observation."""
    job = LatestValues(spark, output_dir or new_temp_path(spark, "latest-values"))
    return job.catch_up(read_stream(spark, data_dir, REVISION_FEED, REVISIONS_SCHEMA))


def stream_region_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return total external debt by year and region with all revisions applied."""
    job = RegionTotals(
        read_star(spark, data_dir), output_dir or new_temp_path(spark, "region-totals")
    )
    return job.catch_up(read_stream(spark, data_dir, REVISION_FEED, REVISIONS_SCHEMA))


def stream_revision_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return daily counts of revisions, withdrawals and late arrivals per indicator."""
    job = RevisionActivity(spark, output_dir or new_temp_path(spark, "activity"))
    return job.catch_up(read_stream(spark, data_dir, REVISION_FEED, REVISIONS_SCHEMA))
