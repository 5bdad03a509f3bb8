"""File names, schemas, readers and writers for a processed release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from debtlens.functions.text import null_if_empty
from debtlens.operators.scalars import with_scalar_columns
from debtlens.operators.summaries import COUNTRY_DEBT_COLUMNS, Summaries
from debtlens.schemas import LONG_TABLE_SCHEMA, MONEY_SUM, TEXT, YEAR, schema_of
from debtlens.sources.files import (
    read_csv,
    read_json_document,
    write_csv,
    write_json_document,
)
from debtlens.sources.storage import join_path, exists, materialize

LONG_TABLE_NAME = "debt_cleaned_long"
QUALITY_DOCUMENT_NAME = "data_quality_summary"

_COUNT, _DOUBLE = LongType(), DoubleType()
_SUM_FIELDS = {"debt_value_usd": MONEY_SUM, "value_billions_usd": _DOUBLE}

# File name template and schema for each summary table.
_SUMMARY_FILES = {
    "top_countries": (
        "top_countries_total_external_debt_{year}",
        StructType([LONG_TABLE_SCHEMA[name] for name in COUNTRY_DEBT_COLUMNS]),
    ),
    "indicator_totals": (
        "indicator_totals_{year}",
        schema_of(series_code=TEXT, series_name=TEXT, measure_type=TEXT, **_SUM_FIELDS),
    ),
    "region_totals": (
        "region_total_external_debt_{year}",
        schema_of(region=TEXT, **_SUM_FIELDS),
    ),
    "trend": ("global_total_external_debt_trend", schema_of(year=YEAR, **_SUM_FIELDS)),
}

# The quality document stores the wide table's shape at each profiled stage as a [rows, columns] pair.
_STAGE_SHAPE_FIELDS = {
    "raw_rows": "raw_shape",
    "deduplicated_rows": "after_duplicate_removal_shape",
    "filtered_rows": "filtered_wide_shape",
}
_PROFILE_FIELDS = {
    "year_start": TEXT,
    "year_end": TEXT,
    "cleaned_rows": _COUNT,
    "countries": _COUNT,
    "indicators": _COUNT,
    "missing_values_after_cleaning": _COUNT,
}
QUALITY_DOCUMENT_SCHEMA = schema_of(
    **dict.fromkeys(_STAGE_SHAPE_FIELDS.values(), ArrayType(_COUNT)),
    **_PROFILE_FIELDS,
    generated_files=ArrayType(TEXT),
    summary=schema_of(
        main_year=YEAR,
        row_count=_COUNT,
        country_count=_COUNT,
        indicator_count=_COUNT,
        total_external_debt_usd=MONEY_SUM,
        total_external_debt_billions_usd=_DOUBLE,
        top_country=TEXT,
        top_country_debt_billions_usd=_DOUBLE,
        lowest_country=TEXT,
        lowest_country_debt_billions_usd=_DOUBLE,
        top_indicator=TEXT,
        top_indicator_billions_usd=_DOUBLE,
    ),
)


def csv_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.csv")


def quality_document_path(folder: str) -> str:
    return join_path(folder, f"{QUALITY_DOCUMENT_NAME}.json")


def write_long_table(long_df: DataFrame, folder: str) -> bool:
    """Overwrite the long table. Nulls and empty strings are both written as empty fields.

    Returns True if no value contains a line break, in which case the table can be read with ``plain=True``.
    """
    text_columns = {
        field.name: null_if_empty(field.name)
        for field in LONG_TABLE_SCHEMA
        if field.dataType == TEXT
    }
    row_text = F.concat_ws("", *text_columns)
    metrics = Observation()
    multiline_count = F.count_if(
        row_text.contains("\n") | row_text.contains("\r")
    ).alias("broken_rows")
    write_csv(
        long_df.withColumns(text_columns).observe(metrics, multiline_count),
        csv_path(folder, LONG_TABLE_NAME),
    )
    return metrics.get["broken_rows"] == 0


def read_long_table(spark: SparkSession, folder: str, plain: bool = False) -> DataFrame:
    """Read the long table. Set ``plain`` to skip multiline detection if the writer found no embedded line breaks."""
    return read_csv(
        spark, csv_path(folder, LONG_TABLE_NAME), LONG_TABLE_SCHEMA, plain=plain
    )


def summary_tables(summaries: Summaries) -> dict[str, DataFrame]:
    """Return the four summary tables keyed by file name."""
    return {
        name.format(year=summaries.year): getattr(summaries, kind)
        for kind, (name, _) in _SUMMARY_FILES.items()
    }


def profile_as_document(profile: DataFrame) -> DataFrame:
    """Convert a data quality profile to the quality document layout."""
    shapes = [
        F.array(count_col, "column_count").alias(name)
        for count_col, name in _STAGE_SHAPE_FIELDS.items()
    ]
    return profile.select(*shapes, *_PROFILE_FIELDS)


def headline_as_document(headline: DataFrame) -> DataFrame:
    """Nest the headline metrics in the quality document's ``summary`` struct."""
    return headline.select(F.struct("*").alias("summary"))


def read_quality_document(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality document as one row. Missing fields are null."""
    return read_json_document(
        spark, quality_document_path(folder), QUALITY_DOCUMENT_SCHEMA
    )


def update_quality_document(fields: DataFrame, folder: str) -> None:
    """Upsert the given fields into the quality document, preserving any other existing fields."""
    spark = fields.sparkSession
    path = quality_document_path(folder)
    if exists(spark, path):
        unchanged_fields = read_quality_document(spark, folder).drop(*fields.columns)
        fields = materialize(
            with_scalar_columns(fields, unchanged_fields).select(
                *QUALITY_DOCUMENT_SCHEMA.names
            )
        )
    write_json_document(fields, path)


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data quality profile from the quality document."""
    row_counts = [
        F.get(shape_col, 0).alias(count_col)
        for count_col, shape_col in _STAGE_SHAPE_FIELDS.items()
    ]
    column_count = F.get("raw_shape", 1).cast("int").alias("column_count")
    return read_quality_document(spark, folder).select(
        *row_counts, column_count, *_PROFILE_FIELDS
    )


def read_summaries(spark: SparkSession, folder: str) -> Summaries:
    """Read the summaries for the reporting year recorded in the quality document."""
    headline = read_quality_document(spark, folder).select("summary.*")
    year = headline.first().main_year
    if year is None:
        raise ValueError(
            f"The quality document in {folder} has no summary. Process the release first."
        )
    tables = {
        kind: read_csv(
            spark, csv_path(folder, name.format(year=year)), schema, split=False
        )
        for kind, (name, schema) in _SUMMARY_FILES.items()
    }
    return Summaries(year=year, headline=headline, **tables)
