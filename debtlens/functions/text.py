"""Whitespace trimming, null marker handling and column name normalization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.config import UNKNOWN
from debtlens.functions.sql_text import literal

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as null when they exactly match an untrimmed value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WORD_PATTERN = "[a-z0-9]+"


def trimmed(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_sql(text: str) -> str:
    """Return the SQL equivalent of ``trimmed``, for use on every column of a wide table."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def null_if_marker_sql(text: str) -> str:
    """Return a SQL expression that converts null markers to null."""
    return f"if({text} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {text})"


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def unknown_if_empty(text: Column | str) -> Column:
    """Replace nulls and empty strings with the ``UNKNOWN`` label."""
    return F.coalesce(null_if_empty(text), F.lit(UNKNOWN))


def to_snake_case(header: str) -> str:
    """Lowercase a header and join its ASCII alphanumeric words with underscores."""
    return "_".join(re.findall(_WORD_PATTERN, header.lower()))


def snake_case(header: Column | str) -> Column:
    """Column expression equivalent of ``to_snake_case``."""
    return F.array_join(
        F.regexp_extract_all(F.lower(header), F.lit(_WORD_PATTERN), 0), "_"
    )
