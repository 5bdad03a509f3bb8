"""Number formatting for reports and the dashboard. Nulls are preserved.

Values are cast to the nearest double and rounded half to even, regardless of locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_billions(value_billions: Column, decimals: int = 2) -> Column:
    """Format an amount given in billions, e.g. ``$1,234.57B`` or ``$-1.00B``."""
    return F.concat(
        F.lit("$"), F.format_number(value_billions.cast("double"), decimals), F.lit("B")
    )


def percent_text(value: Column) -> Column:
    """Format a percentage, e.g. ``12.34%``."""
    return F.concat(F.format_number(value.cast("double"), 2), F.lit("%"))


def count_text(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)
