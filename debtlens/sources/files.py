"""CSV and JSON I/O. Writers produce a directory of part files; readers accept a file or a directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from debtlens.functions.csv_text import ends_inside_quotes
from debtlens.functions.text import WHITE_SPACE, to_snake_case
from debtlens.schemas import TEXT, schema_of, year_column
from debtlens.sources.storage import require_path

LATIN_1 = "ISO-8859-1"

_CSV_OPTIONS = {"header": True, "escape": '"'}


class FileGroup(NamedTuple):
    """CSV files that can be read in a single scan. They are splittable unless ``multiline`` is set."""

    paths: list[str]
    multiline: bool


def standardize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert raw headers to trimmed snake_case column names, mapping years such as ``2010`` to ``y2010``.

    On a name collision, the first column keeps the name and later ones are suffixed with their position.
    """
    names: list[str] = []
    for position, header in enumerate(headers, start=1):
        trimmed = header.strip(WHITE_SPACE)
        name = (
            year_column(int(trimmed))
            if re.fullmatch("[0-9]{4}", trimmed)
            else to_snake_case(trimmed)
        )
        names.append(name if name and name not in names else f"{name}__{position}")
    return names


def with_standard_names(rows: DataFrame) -> DataFrame:
    return rows.toDF(*standardize_column_names(rows.columns))


def group_files(spark: SparkSession, path: str, plain: bool = False) -> list[FileGroup]:
    """Group the files at a path by header and by whether they contain multiline quoted fields.

    Both are detected in one parallel scan. Each file with a multiline header gets its own group.
    Set ``plain`` to skip the scan when the files are known to share a header and have only single-line records.
    """
    if plain:
        return [FileGroup([path], False)]
    lines = spark.read.text(path).select(
        "value", "_metadata.*", F.monotonically_increasing_id().alias("number")
    )
    line = F.col("value")
    # The first split of a file is read by a single task, so its row IDs follow line order.
    line_order = F.when(
        (F.col("file_block_start") == 0) & (F.trim(line) != ""), F.col("number")
    )
    flagged_lines = lines.withColumns(
        {"leading": line_order, "is_open": ends_inside_quotes(line)}
    )
    by_file = flagged_lines.filter("leading IS NOT NULL OR is_open").groupBy(
        "file_path"
    )
    file_info = by_file.agg(
        F.min_by(line, "leading").alias("header"),
        F.bool_or("is_open").alias("multiline"),
    )
    per_file_key = F.when(ends_inside_quotes(F.col("header")), F.col("file_path"))
    groups = file_info.groupBy("header", per_file_key, "multiline").agg(
        F.collect_list("file_path").alias("paths")
    )
    result = sorted(
        FileGroup(sorted(map(_escape_glob, group.paths)), group.multiline)
        for group in groups.collect()
    )
    return (
        result
        if len(result) > 1
        else [FileGroup([path], any(group.multiline for group in result))]
    )


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw Latin-1 CSV as string columns with standardized names.

    Each file in a directory is parsed using its own header. Missing columns are filled with nulls.
    """

    def read_group(group: FileGroup) -> DataFrame:
        options = {**_CSV_OPTIONS, "encoding": LATIN_1, "multiLine": group.multiline}
        # Read the header as a data row, since Spark would rename every occurrence of a duplicate column name.
        header = (
            spark.read.csv(group.paths[0], **{**options, "header": False}).first() or []
        )
        names = standardize_column_names([name or "" for name in header])
        return spark.read.csv(
            group.paths, schema_of(**dict.fromkeys(names, TEXT)), **options
        )

    dfs = map(read_group, group_files(spark, require_path(spark, path, "the raw file")))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    split: bool = True,
    plain: bool = False,
) -> DataFrame:
    """Read a UTF-8 CSV table whose columns must match ``schema``.

    An empty field is read as null and ``""`` as an empty string. A malformed record fails the job.
    With ``split=False``, each file is read by one task, so small tables can skip the multiline detection scan.
    Set ``plain`` for a table known to have only single-line records to split it without that scan.
    """
    require_path(spark, path, "the table")
    # Spark reads a quoted empty field as null unless nullValue is overridden, so use a sentinel
    # that won't occur in the data. Unquoted empty fields are still read as null.
    options = {
        **_CSV_OPTIONS,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    groups = group_files(spark, path, plain) if split else [FileGroup([path], True)]
    dfs = (
        spark.read.csv(group.paths, schema, multiLine=group.multiline, **options)
        for group in groups
    )
    return reduce(DataFrame.unionByName, dfs)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 CSV table, preserving whitespace and writing decimals in full, without scientific notation."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    rows.withColumns(
        {name: F.col(name).try_cast("string") for name in decimal_columns}
    ).write.csv(
        path,
        mode="overwrite",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Overwrite a JSON document with a single-row DataFrame, preserving null fields."""
    df.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single-line or multiline JSON document as one row."""
    return spark.read.json(
        require_path(spark, path, "the document"),
        schema,
        multiLine=True,
        mode="FAILFAST",
    )
