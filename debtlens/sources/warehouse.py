"""Star schema storage: the fact table's file layout and typed tables in a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.config import REPORTING_YEAR, TOP_COUNTRIES_VIEW, TOTAL_DEBT_CODE
from debtlens.datasets import Star
from debtlens.functions.sql_text import literal, quoted
from debtlens.schemas import COUNTRIES, FACTS, STAR_TABLES, VALUE, TableSpec
from debtlens.session import enable_skew_join_optimization
from debtlens.sources.storage import join_path, make_folder, save_table

_FACT_SORT_COLUMNS = ["year", "indicator_code", "country_code", "debt_id"]


def cluster_facts(facts: DataFrame) -> DataFrame:
    """Range-partition and sort facts by year, indicator and country for storage.

    Each year is written as a partition, within which Parquet statistics enable data skipping by indicator
    or country. Ending the range key with the ID keeps task and file sizes balanced even on skewed data.
    """
    return facts.repartitionByRange(*_FACT_SORT_COLUMNS).sortWithinPartitions(
        *_FACT_SORT_COLUMNS
    )


def write_partitioned_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Overwrite the fact table in ``folder`` with clustered, partitioned data and read it back."""
    return save_table(
        cluster_facts(facts),
        join_path(folder, f"{FACTS.name}.parquet"),
        [FACTS.partition_column],
    )


def describe_facts(facts: DataFrame) -> DataFrame:
    """Compute metrics per year and indicator for reconciling a stored fact table with its source."""
    return facts.groupBy("year", "indicator_code").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_code").alias("country_count"),
        F.sum(VALUE).alias("value_sum_usd"),
        F.min("debt_id").alias("first_debt_id"),
        F.max("debt_id").alias("last_debt_id"),
    )


def create_star_schema(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it doesn't exist, then drop and recreate the three typed tables.

    They are external tables under ``folder``, so they can be recreated over the files of an interrupted
    run, and dropping them deletes no data.
    """
    # Use fully qualified URIs, because the catalog resolves relative locations against its warehouse directory.
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(make_folder(spark, folder))}"
    )
    for table in reversed(STAR_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS {quoted(database, table.name)}")
    for table in STAR_TABLES:
        columns = ", ".join(
            f"{column.name} {column.sql_type}" for column in table.columns
        )
        partition_clause = (
            f"PARTITIONED BY ({table.partition_column})"
            if table.partition_column
            else ""
        )
        location = literal(
            make_folder(spark, join_path(folder, f"{table.name}.parquet"))
        )
        table_name = quoted(database, table.name)
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {partition_clause} LOCATION {location}"
        )


def read_table(spark: SparkSession, database: str, table: TableSpec) -> DataFrame:
    return spark.table(quoted(database, table.name)).select(*table.names)


def replace_rows(df: DataFrame, database: str, table: TableSpec) -> DataFrame:
    """Overwrite an entire catalog table with typed rows and read it back."""
    spark = df.sparkSession
    table_name = quoted(database, table.name)
    output_df = cluster_facts(df) if table == FACTS else df
    writer = output_df.select(*spark.table(table_name).columns).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.insertInto(table_name, overwrite=True)
    return read_table(spark, database, table)


def read_catalog_star(spark: SparkSession, database: str) -> Star:
    enable_skew_join_optimization(spark)
    return Star(*(read_table(spark, database, table) for table in STAR_TABLES))


def create_top_countries_view(
    spark: SparkSession, database: str, year: int = REPORTING_YEAR, k: int = 10
) -> DataFrame:
    """Create or replace a view of the top ``k`` countries by total external debt, for SQL users of the database."""
    view = quoted(database, TOP_COUNTRIES_VIEW.format(k=k, year=year))
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT country_name, region, debt_value_usd AS total_external_debt_usd,
            value_billions_usd AS total_external_debt_billions_usd
        FROM {quoted(database, FACTS.name)} JOIN {quoted(database, COUNTRIES.name)} USING (country_code)
        WHERE year = {year:d} AND indicator_code = {literal(TOTAL_DEBT_CODE)}
        ORDER BY debt_value_usd DESC, debt_id
        LIMIT {k:d}
        """)
    return spark.table(view)
