"""Column expressions for documents and their text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_columns``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), empty_if_null("text"), *extra_columns
    )


def empty_if_null(column_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, preserving its name."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias(column_name)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character avoids the regex engine.
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), body)[0]


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded_df``, using a null-safe anti join."""
    excluded_ids_df = excluded_df.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids_df,
        docs["doc_id"].eqNullSafe(excluded_ids_df["unwanted_id"]),
        "left_anti",
    )
