"""Jobs that process a raw release into published files, profile its data quality and audit dropped rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from debtlens.config import END_YEAR, REPORTING_YEAR, START_YEAR
from debtlens.datasets import Release
from debtlens.functions.numbers import sum_money
from debtlens.functions.sql_text import constant_array
from debtlens.operators import cleaning, dimensions, quality
from debtlens.operators.scalars import with_scalar_columns
from debtlens.operators.summaries import summarize
from debtlens.schemas import (
    COUNTRIES,
    FACTS,
    INDICATORS,
    MONEY_SUM,
    TEXT,
    VALUE,
    schema_of,
)
from debtlens.session import run_concurrently
from debtlens.sources import processed
from debtlens.sources.files import write_csv, write_json_document
from debtlens.sources.storage import (
    join_path,
    materialize,
    save_table,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

ROW_AUDIT_FILE = "row_audit.parquet"

_OUTPUT_SUMMARY_SCHEMA = schema_of(
    output_name=TEXT,
    row_count=LongType(),
    column_count=IntegerType(),
    value_sum_usd=MONEY_SUM,
)


@dataclass(frozen=True)
class ProcessedRelease:
    """Run summary with one row per output and the cleaned panel's row, country and indicator counts."""

    outputs: DataFrame
    rows: int
    countries: int
    indicators: int

    def __str__(self) -> str:
        return f"{self.rows:,} rows for {self.countries:,} countries and {self.indicators:,} indicators"


def process_release(
    release: Release,
    output_dir: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    reporting_year: int = REPORTING_YEAR,
) -> ProcessedRelease:
    """Write the long table, the star tables and four summaries as CSV, and the quality document as JSON.

    The export is read and deduplicated once. All outputs derive from one materialized panel with assigned IDs,
    so IDs are consistent across them. Existing outputs are overwritten. The quality document lists the other
    outputs and is written last.
    """
    spark = release.wide.sparkSession
    years = cleaning.get_available_years(release.wide, start_year, end_year)
    stage_metrics = Observation()
    deduplicated = quality.count_copies(release.wide).observe(
        stage_metrics, *quality.stage_counts()
    )
    panel = cleaning.build_panel_with_ids(
        cleaning.filter_debt_series(deduplicated), release, years
    )
    summaries = summarize(panel, reporting_year)
    tables = {
        processed.LONG_TABLE_NAME: dimensions.long_table(panel),
        COUNTRIES.name: dimensions.country_dimension(panel),
        INDICATORS.name: dimensions.indicator_dimension(panel),
        FACTS.name: dimensions.fact_table(panel),
        **processed.summary_tables(summaries),
    }

    def build_quality_document() -> DataFrame:
        count_renames = {
            "row_count": "cleaned_rows",
            "country_count": "countries",
            "indicator_count": "indicators",
        }
        headline = materialize(summaries.headline)
        counts = headline.withColumnsRenamed(count_renames).withColumns(
            {k: F.lit(v) for k, v in stage_metrics.get.items()}
        )
        profile = processed.profile_as_document(
            quality.build_profile(counts, release.wide, years)
        )
        profile_with_files = profile.withColumn(
            "generated_files", constant_array(f"{name}.csv" for name in tables)
        )
        return with_scalar_columns(
            profile_with_files, processed.headline_as_document(headline)
        )

    write_tasks = {
        name: partial(_write_table, df, output_dir, name) for name, df in tables.items()
    }
    document, *outputs = run_concurrently(
        spark, {"document": build_quality_document, **write_tasks}
    ).values()
    write_json_document(document, processed.quality_document_path(output_dir))
    outputs.append(
        _describe_output(processed.QUALITY_DOCUMENT_NAME, document, row_count=1)
    )

    counts = document.select("cleaned_rows", "countries", "indicators").first()
    result = ProcessedRelease(
        create_small_dataframe(spark, outputs, _OUTPUT_SUMMARY_SCHEMA), *counts
    )
    logger.info("Stored %s in %s", result, output_dir)
    return result


def _describe_output(name: str, output: DataFrame, **metrics) -> dict:
    return {"output_name": name, "column_count": len(output.columns), **metrics}


def _write_table(rows: DataFrame, folder: str, name: str) -> dict:
    """Write one CSV output and return its summary, using metrics observed during the write."""
    metric_exprs = [F.count("*").alias("row_count")]
    if VALUE in rows.columns:
        metric_exprs.append(sum_money(VALUE).alias("value_sum_usd"))
    write_metrics = Observation()
    write_csv(
        rows.observe(write_metrics, *metric_exprs), processed.csv_path(folder, name)
    )
    return _describe_output(name, rows, **write_metrics.get)


def publish_profile(
    release: Release,
    output_dir: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Write the data quality profile to the quality document and return the saved profile."""
    profile = quality.profile_release(release, start_year, end_year)
    processed.update_quality_document(
        processed.profile_as_document(profile), output_dir
    )
    return processed.read_profile(profile.sparkSession, output_dir)


def audit_release(
    release: Release,
    output_dir: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Write the export's rows to an audit table partitioned by outcome and return row counts per outcome."""
    outcomes = quality.classify_row_outcomes(release, start_year, end_year)
    return quality.outcome_counts(
        save_table(outcomes, join_path(output_dir, ROW_AUDIT_FILE), ["outcome"])
    )
