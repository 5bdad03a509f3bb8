"""Helpers for rendering SQL identifiers and literals.

Building a ``Column`` takes several JVM calls. When a plan has hundreds of literals or
repeats an expression for every column, passing a SQL string instead saves seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(*parts: str) -> str:
    """Quote a column name or multipart table name as a SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def literal(value: str | int | float | Iterable) -> str:
    """Render a string, 64-bit integer, finite double, or array of one of those types as a SQL literal."""
    if isinstance(value, str):
        return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    if isinstance(value, Iterable):
        return "array({})".format(", ".join(map(literal, value)))
    return f"{value}D" if isinstance(value, float) else f"{value}L"


def constant_array(values: Iterable) -> Column:
    return F.expr(literal(values))
