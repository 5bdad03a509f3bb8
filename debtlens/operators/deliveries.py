"""Validate and parse delivered CSV files, stored one file per row, each with its own header.

The input has ``file_id`` and ``content``, the Latin-1 bytes of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.config import END_YEAR, START_YEAR
from debtlens.functions import csv_text
from debtlens.functions.sql_text import constant_array
from debtlens.functions.text import snake_case, trimmed, null_if_marker_sql
from debtlens.schemas import IDENTIFIER_HEADERS, YEAR, year_column
from debtlens.session import get_shuffle_partitions
from debtlens.sources.files import LATIN_1
from debtlens.sources.storage import materialize


def _with_parsed_header(files: DataFrame) -> DataFrame:
    """Decode each file into ``text`` and parse its header into trimmed column ``names``."""
    text = F.decode("content", LATIN_1)
    header_names = F.transform(
        csv_text.split_fields(csv_text.extract_first_record(text)),
        lambda field: trimmed(csv_text.unquote_field(field)),
    )
    return files.select(
        "file_id",
        text.alias("text"),
        F.coalesce(header_names, F.array()).alias("names"),
    )


def _years_in_header(start_year: int, end_year: int) -> Column:
    return F.array_intersect(
        constant_array(map(str, range(start_year, end_year + 1))), "names"
    )


def _missing_identifiers() -> Column:
    return F.array_except(constant_array(IDENTIFIER_HEADERS), "names")


def validate_headers(
    files: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Report whether each file's header contains all identifier columns and at least one requested year."""
    headers_df = _with_parsed_header(files).select(
        "file_id",
        _years_in_header(start_year, end_year)
        .cast(f"array<{YEAR.simpleString()}>")
        .alias("years"),
        _missing_identifiers().alias("missing"),
    )
    status = (
        F.when(F.size("years") == 0, "no_years")
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise("ok")
    )
    return headers_df.select(
        "file_id",
        status.alias("status"),
        F.array_join("missing", ", ").alias("missing_columns"),
        F.size("years").alias("year_count"),
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
    )


def normalize_header_names(files: DataFrame) -> DataFrame:
    """Map each header field to its snake_case name and flag name collisions within a file."""
    headers_df = _with_parsed_header(files).select(
        "file_id", F.posexplode("names").alias("index", "header")
    )
    normalized_df = headers_df.select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "header",
        snake_case("header").alias("column_name"),
    )
    return normalized_df.withColumn(
        "collides", F.count("*").over(Window.partitionBy("file_id", "column_name")) > 1
    )


def parse_files(
    files: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Parse the data records of all files with a valid header into one wide table.

    Columns are resolved by name. Values are not trimmed; null markers and missing fields become null.
    The task that reads a file only splits it into records. Records are repartitioned before field
    parsing so that one large file doesn't create a straggler task.
    """
    header_to_column = IDENTIFIER_HEADERS | {
        str(year): year_column(year) for year in range(start_year, end_year + 1)
    }
    is_valid = (F.size(_years_in_header(start_year, end_year)) > 0) & (
        F.size(_missing_identifiers()) == 0
    )
    field_indexes = F.transform(
        constant_array(header_to_column),
        lambda header: (F.array_position("names", header) - 1).cast("int"),
    )
    split_df = _with_parsed_header(files).select(
        "file_id",
        field_indexes.alias("indexes"),
        F.when(is_valid, csv_text.split_records("text")).alias("records"),
    )
    records_df = (
        split_df.select(
            "file_id",
            "indexes",
            F.posexplode_outer("records").alias("number", "record"),
        )
        .filter("number > 0")
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "number")
        .select("file_id", "indexes", csv_text.split_fields("record").alias("fields"))
    )
    selected_fields = F.transform(
        "indexes", lambda index: csv_text.unquote_field(F.get("fields", index))
    )
    column_exprs = (
        f"{null_if_marker_sql(f'cells[{position}]')} AS {name}"
        for position, name in enumerate(header_to_column.values())
    )
    return records_df.select("file_id", selected_fields.alias("cells")).selectExpr(
        "file_id", *column_exprs
    )


def materialize_export(
    files: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Parse the files into a release's wide export and materialize it to avoid reparsing."""
    return materialize(parse_files(files, start_year, end_year).drop("file_id"))
