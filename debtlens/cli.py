"""Command-line interface for the end-to-end jobs: ``python -m debtlens <job> INPUT OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import END_YEAR, REPORTING_YEAR, START_YEAR, TOTAL_DEBT_CODE
from debtlens.datasets import Star
from debtlens.plans.analytics_suite import run_suite
from debtlens.plans.dashboard_refresh import refresh_from_long_table, refresh_from_star
from debtlens.plans.release import audit_release, process_release
from debtlens.plans.report import build_report
from debtlens.plans.revision_merge import merge_revisions
from debtlens.plans.star_load import DATABASE, load_star
from debtlens.schemas import FACTS
from debtlens.session import build_session
from debtlens.sources import processed, tables
from debtlens.sources.storage import join_path, exists, require_path

Job = Callable[[SparkSession, argparse.Namespace], None]


def _show_summary(summary_df: DataFrame) -> None:
    """Print a summary in full. Expects one row per output, outcome, filter option or report line."""
    summary_df.show(summary_df.count(), truncate=False)


def _read_star_schema(spark: SparkSession, options: argparse.Namespace) -> Star:
    star = tables.read_star(spark, options.input, options.total_code)
    if options.facts:
        return star.with_facts(
            spark.read.schema(FACTS.schema).parquet(
                require_path(spark, options.facts, "the fact table")
            )
        )
    return star


def _run_process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a raw release into the long table, the star, four summaries and a quality document."""
    release = tables.read_release(spark, options.input, options.names)
    result = process_release(
        release, options.output, options.start_year, options.end_year, options.year
    )
    _show_summary(result.outputs)
    print(f"Stored {result}.")


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the rows of a raw release by the reason that cleaning drops or keeps them."""
    release = tables.read_release(spark, options.input, options.names)
    _show_summary(
        audit_release(release, options.output, options.start_year, options.end_year)
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load staged rows or a processed release into the typed star tables."""
    if join_path(options.input) == join_path(options.output):
        raise ValueError(
            "Load into another folder than the input; its tables would be replaced."
        )
    _show_summary(
        load_star(
            tables.read_staged(spark, options.input),
            options.output,
            options.database,
            options.year,
        )
    )


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer and store all standard questions about the star tables."""
    _show_summary(
        run_suite(_read_star_schema(spark, options), options.output, options.year)
    )


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the dashboard's panels, from a processed release or from the star tables."""
    if not options.facts and exists(
        spark, processed.csv_path(options.input, processed.LONG_TABLE_NAME)
    ):
        long_df = processed.read_long_table(spark, options.input)
        panels = refresh_from_long_table(
            long_df, options.output, options.year, options.total_code
        )
    else:
        panels = refresh_from_star(
            _read_star_schema(spark, options), options.output, options.year
        )
    _show_summary(panels["filter_options"])


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the report's tables and findings, from the summaries of a processed release."""
    report = build_report(spark, options.input, options.output)
    _show_summary(report.tables.orderBy("section", "position"))
    _show_summary(report.findings.orderBy("position").select("finding"))


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the fact table with the revision feed merged in."""
    revisions_df = tables.read_revisions(spark, options.revisions or options.input)
    merged_df = merge_revisions(
        tables.read_star(spark, options.input),
        revisions_df,
        options.output,
        options.previous,
    )
    print(f"Stored {merged_df.count():,} facts.")


_OPTIONS = {
    "--start-year": {
        "type": int,
        "default": START_YEAR,
        "help": "first year column to use",
    },
    "--end-year": {"type": int, "default": END_YEAR, "help": "last year column to use"},
    "--year": {"type": int, "default": REPORTING_YEAR, "help": "reporting year"},
    "--total-code": {
        "default": TOTAL_DEBT_CODE,
        "help": "code of the total-debt series",
    },
    "--database": {"default": DATABASE, "help": "catalog database of the star tables"},
    "--facts": {
        "help": "Parquet fact table to use instead of the input's, such as a merged one"
    },
    "--revisions": {
        "help": "folder that holds debt_revisions, if not the input folder"
    },
    "--previous": {"help": "output folder of an earlier merge to carry on from"},
    "--names": {
        "nargs": 3,
        "default": tables.RELEASE_TABLES,
        "metavar": ("EXPORT", "COUNTRIES", "SERIES"),
        "help": "names of the three raw files, without extension",
    },
}

_JOBS: dict[str, tuple[Job, list[str]]] = {
    "process": (_run_process, ["--names", "--start-year", "--end-year", "--year"]),
    "audit": (_run_audit, ["--names", "--start-year", "--end-year"]),
    "load": (_run_load, ["--database", "--year"]),
    "analyse": (_run_analysis, ["--year", "--total-code", "--facts"]),
    "dashboard": (_run_dashboard, ["--year", "--total-code", "--facts"]),
    "report": (_run_report, []),
    "merge": (_run_merge, ["--revisions", "--previous"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="debtlens", description="External-debt analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, flags) in _JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="folder that holds the input tables")
        subparser.add_argument(
            "output",
            help="folder for the results; earlier results of the job are replaced",
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    try:
        options.job(build_session(), options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"debtlens: {error}") from error
    print(f"The results are in {options.output}.")
