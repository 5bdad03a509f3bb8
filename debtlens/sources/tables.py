"""Readers for input tables stored in a directory as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from debtlens.config import TOTAL_DEBT_CODE
from debtlens.datasets import Release, StagedLoad, Star
from debtlens.schemas import (
    COUNTRIES,
    FACTS,
    ID,
    INDICATORS,
    REVISIONS_SCHEMA,
    STAR_TABLES,
    TEXT,
    TableSpec,
    schema_of,
)
from debtlens.session import enable_skew_join_optimization
from debtlens.sources.files import read_csv, read_raw_csv, with_standard_names
from debtlens.sources.storage import join_path, exists, require_path

WIDE = "debt_wide"
COUNTRY_META = "country_meta"
SERIES_META = "series_meta"
RELEASE_TABLES = (WIDE, COUNTRY_META, SERIES_META)
REVISION_FEED = "debt_revisions"
DELIVERIES = "export_files"


def _find_table_path(
    spark: SparkSession, folder: str, name: str, *fallbacks: str
) -> str:
    """Return the first existing path for a table, trying Parquet, then CSV, then ``fallbacks``."""
    candidates = [f"{name}.parquet", f"{name}.csv", *fallbacks]
    for candidate in candidates:
        if exists(spark, join_path(folder, candidate)):
            return join_path(folder, candidate)
    raise FileNotFoundError(
        f"Cannot find the table {name}: {folder} holds no {' or '.join(candidates)}."
    )


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str = WIDE) -> DataFrame:
    """Read one table of a raw release, by default the wide export. CSV input is assumed to be Latin-1."""
    path = _find_table_path(spark, folder, name)
    return (
        read_raw_csv(spark, path)
        if path.endswith(".csv")
        else with_standard_names(spark.read.parquet(path))
    )


def read_release(
    spark: SparkSession, folder: str, table_names: Sequence[str] = RELEASE_TABLES
) -> Release:
    """Read a raw release. ``table_names`` lists the export and the two metadata files, without extensions."""
    enable_skew_join_optimization(spark)
    return Release(*(read_raw(spark, folder, name) for name in table_names))


class _LazyStar(Star):
    """A star schema that loads its tables lazily, so only the tables a query reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str, total_code: str) -> None:
        self._spark = spark
        self._folder = folder
        self.total_code = total_code

    def _open(self, table: TableSpec) -> DataFrame:
        return _read_with_schema(
            self._spark,
            _find_table_path(self._spark, self._folder, table.name),
            table.schema,
        )

    @cached_property
    def countries(self) -> DataFrame:
        return self._open(COUNTRIES)

    @cached_property
    def indicators(self) -> DataFrame:
        return self._open(INDICATORS)

    @cached_property
    def facts(self) -> DataFrame:
        return self._open(FACTS)


def read_star(
    spark: SparkSession, folder: str, total_code: str = TOTAL_DEBT_CODE
) -> Star:
    """Read the star schema tables lazily. Each table's file listing is computed once and reused across queries."""
    enable_skew_join_optimization(spark)
    return _LazyStar(spark, folder, total_code)


def read_staged(spark: SparkSession, folder: str) -> StagedLoad:
    """Read the ``stage_*`` tables as strings, falling back to the star schema CSV files of a processed release."""
    enable_skew_join_optimization(spark)
    paths = {
        table: _find_table_path(spark, folder, table.staged_name, f"{table.name}.csv")
        for table in STAR_TABLES
    }
    return StagedLoad(
        *(
            _read_with_schema(spark, path, table.staged_schema)
            for table, path in paths.items()
        )
    )


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return _read_with_schema(
        spark, _find_table_path(spark, folder, REVISION_FEED), REVISIONS_SCHEMA
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of delivered files, with one unparsed file per row."""
    path = require_path(
        spark, join_path(folder, f"{DELIVERIES}.parquet"), "the delivered files"
    )
    return spark.read.schema(
        schema_of(file_id=ID, file_name=TEXT, content=BinaryType())
    ).parquet(path)
