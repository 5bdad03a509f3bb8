"""Bulk load staged string data into the typed star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.config import REPORTING_YEAR
from debtlens.datasets import StagedLoad
from debtlens.operators.constraints import LOADED, select_valid_rows, with_load_outcome
from debtlens.schemas import FACTS, MONEY, VALUE, TableSpec
from debtlens.session import run_concurrently
from debtlens.sources import warehouse
from debtlens.sources.storage import join_path, materialize, save_table

DATABASE = "debt_star"
REJECTED_FOLDER = "refused"


def load_star(
    staged: StagedLoad,
    output_dir: str,
    database: str = DATABASE,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Recreate and load the star tables under ``output_dir``, then create the top-ten view for ``year``.

    Dimensions are loaded before facts. Rows that violate a constraint are quarantined in the ``refused``
    subdirectory with their staged values and load outcome.
    Returns row counts per table and outcome, and the sum of the loaded amounts.
    """
    spark = staged.facts.sparkSession
    warehouse.create_star_schema(spark, database, output_dir)
    load = partial(_load_table, output_dir, database)
    counts = run_concurrently(
        spark,
        {table.name: partial(load, table, df) for table, df in staged.dimensions()},
    )
    parents = {
        table.key.name: warehouse.read_table(spark, database, table)
        for table, _ in staged.dimensions()
    }
    counts[FACTS.name] = load(FACTS, staged.facts, parents)
    warehouse.create_top_countries_view(spark, database, year)
    # Materialize the counts so that they still reflect this load after the tables are reloaded.
    return materialize(reduce(DataFrame.unionByName, counts.values()))


def _load_table(
    output_dir: str,
    database: str,
    table: TableSpec,
    rows: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    rows_with_outcome = materialize(with_load_outcome(rows, table, parents))
    rejected_path = join_path(output_dir, REJECTED_FOLDER, f"{table.name}.parquet")
    write_tasks = {
        "loaded": lambda: warehouse.replace_rows(
            select_valid_rows(rows_with_outcome, table), database, table
        ),
        "refused": lambda: save_table(
            rows_with_outcome.filter(F.col("outcome") != LOADED), rejected_path
        ),
    }
    loaded, rejected = run_concurrently(rows.sparkSession, write_tasks).values()

    amount = F.col(VALUE) if VALUE in table.names else F.lit(None).cast(MONEY)
    loaded_amounts = loaded.select(
        F.lit(LOADED).alias("outcome"), amount.alias("amount")
    )
    by_outcome = loaded_amounts.unionByName(
        rejected.select("outcome"), allowMissingColumns=True
    ).groupBy("outcome")
    counts = by_outcome.agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("value_sum_usd")
    )
    return counts.select(F.lit(table.name).alias("table_name"), "*")
