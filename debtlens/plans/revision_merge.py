"""Merge the revision feed into a saved copy of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from debtlens.datasets import Star
from debtlens.operators.revisions import (
    apply_revisions,
    latest_valid_revisions,
    find_unknown_code_revisions,
)
from debtlens.schemas import FACTS, ID
from debtlens.session import run_concurrently
from debtlens.sources.storage import join_path, require_path, save_table

MERGED_FACTS_FILE = "debt_data_revised.parquet"
APPLIED_REVISIONS_FILE = "applied_revisions.parquet"
REJECTED_REVISIONS_FILE = "unknown_code_revisions.parquet"


def merge_revisions(
    star: Star, revisions: DataFrame, output_dir: str, previous_dir: str | None = None
) -> DataFrame:
    """Write the revised fact table, partitioned by year, and return it.

    Applied revisions and revisions with unknown codes are written to separate tables.

    If ``previous_dir`` is given, that merge's output is used instead of the star's facts, and its
    revisions still apply unless newer ones supersede them. The job is idempotent: inputs are never
    modified and fully determine the result, including new IDs, so it is safe to rerun after an interruption.
    """
    spark, all_revisions = revisions.sparkSession, revisions
    if previous_dir:
        if join_path(previous_dir) == join_path(output_dir):
            raise ValueError(
                "Merge into another folder than that of the previous merge; its tables would be replaced."
            )
        merged_path, applied_path = (
            require_path(spark, join_path(previous_dir, name), "the earlier merge")
            for name in (MERGED_FACTS_FILE, APPLIED_REVISIONS_FILE)
        )
        star = star.with_facts(
            spark.read.schema(FACTS.schema.add("revision_id", ID)).parquet(merged_path)
        )
        all_revisions = revisions.unionByName(
            spark.read.parquet(applied_path), allowMissingColumns=True
        )

    def merge_and_write() -> DataFrame:
        latest_revisions = save_table(
            latest_valid_revisions(star, all_revisions),
            join_path(output_dir, APPLIED_REVISIONS_FILE),
        )
        return save_table(
            apply_revisions(star, all_revisions, latest_revisions),
            join_path(output_dir, MERGED_FACTS_FILE),
            [FACTS.partition_column],
        )

    def write_rejected() -> DataFrame:
        return save_table(
            find_unknown_code_revisions(star, revisions),
            join_path(output_dir, REJECTED_REVISIONS_FILE),
        )

    return run_concurrently(
        spark,
        {MERGED_FACTS_FILE: merge_and_write, REJECTED_REVISIONS_FILE: write_rejected},
    )[MERGED_FACTS_FILE]
