"""Queries that validate the staging tables and load, write or export the star schema.

Queries that write results use ``output_dir``, which defaults to a new temporary directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debtlens.config import REPORTING_YEAR
from debtlens.operators import constraints
from debtlens.plans.analytics_suite import run_suite_on_database
from debtlens.plans.star_load import DATABASE, load_star
from debtlens.sources import processed, warehouse
from debtlens.sources.storage import join_path, new_temp_path
from debtlens.sources.tables import read_staged, read_star


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate and load the typed star schema tables; return row counts by table and outcome."""
    return load_star(
        read_staged(spark, data_dir), output_dir or new_temp_path(spark, "star")
    )


def query_loaded_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Load the staged rows and run the analytics suite on the database; return one row per saved result."""
    output_path = output_dir or new_temp_path(spark, "star")
    load_star(read_staged(spark, data_dir), output_path, database, year)
    return run_suite_on_database(
        spark, database, join_path(output_path, "answers"), year
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the staging tables."""
    return constraints.find_duplicate_keys(read_staged(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the staged facts that have no matching staged dimension row."""
    return constraints.find_orphan_codes(read_staged(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the staging tables."""
    return constraints.count_nulls(read_staged(spark, data_dir))


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that violate their column's length limit or numeric type."""
    return constraints.count_domain_violations(read_staged(spark, data_dir))


def check_observation_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the fact table."""
    return constraints.find_duplicate_observations(read_star(spark, data_dir).facts)


def export_long_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalise the star schema into the long table, write it as CSV and read it back with typed columns."""
    output_path = output_dir or new_temp_path(spark, "export")
    is_plain_csv = processed.write_long_table(
        read_star(spark, data_dir).long_table(), output_path
    )
    return processed.read_long_table(spark, output_path, is_plain_csv)


def write_partitioned_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the partitioned fact table, organised by year, indicator and country.

    Returns summary statistics for the written table by year and indicator.
    """
    output_path = output_dir or new_temp_path(spark, "facts")
    return warehouse.describe_facts(
        warehouse.write_partitioned_facts(read_star(spark, data_dir).facts, output_path)
    )
