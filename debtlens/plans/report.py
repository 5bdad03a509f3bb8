"""Build the annual report datasets using only the saved summaries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import END_YEAR, REPORTING_YEAR, START_YEAR
from debtlens.datasets import Release
from debtlens.operators import reporting
from debtlens.operators.summaries import Summaries
from debtlens.plans.release import process_release
from debtlens.session import run_concurrently
from debtlens.sources import processed
from debtlens.sources.files import write_csv
from debtlens.sources.storage import join_path, save_table

REPORT_FOLDER = "report"


@dataclass(frozen=True)
class Report:
    """Saved report datasets: the unioned tables, the five findings and the period covered."""

    tables: DataFrame
    findings: DataFrame
    period: DataFrame


def write_summaries(summaries: Summaries, output_dir: str) -> None:
    """Write four summary CSVs, then add the headline metrics to the quality document, matching ``process_release``."""
    write_tasks = {
        name: partial(write_csv, df, processed.csv_path(output_dir, name))
        for name, df in processed.summary_tables(summaries).items()
    }
    run_concurrently(summaries.headline.sparkSession, write_tasks)
    processed.update_quality_document(
        processed.headline_as_document(summaries.headline), output_dir
    )


def build_report(spark: SparkSession, summaries_dir: str, output_dir: str) -> Report:
    """Build the report from the summaries in ``summaries_dir``, overwriting any report in ``output_dir``."""
    summaries = processed.read_summaries(spark, summaries_dir)
    findings_args = (
        summaries.year,
        summaries.top_countries,
        summaries.region_totals,
        summaries.trend,
    )
    document = processed.read_quality_document(spark, summaries_dir)
    section_builders = {
        "tables": partial(reporting.report_tables, summaries),
        "findings": partial(reporting.findings, *findings_args),
        "period": partial(
            document.select, "summary.main_year", "year_start", "year_end"
        ),
    }

    def write_section(name: str) -> DataFrame:
        return save_table(
            section_builders[name](), join_path(output_dir, f"report_{name}.parquet")
        )

    return Report(
        **run_concurrently(
            spark, {name: partial(write_section, name) for name in section_builders}
        )
    )


def process_release_and_report(
    release: Release,
    output_dir: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    reporting_year: int = REPORTING_YEAR,
) -> Report:
    """Process a release into ``output_dir``, then build the report from those outputs in its ``report`` subdirectory."""
    process_release(release, output_dir, start_year, end_year, reporting_year)
    return build_report(
        release.wide.sparkSession, output_dir, join_path(output_dir, REPORT_FOLDER)
    )
