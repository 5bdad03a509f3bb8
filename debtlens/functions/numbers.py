"""Parsing and arithmetic for monetary amounts.

Amounts are parsed directly to decimals, so sums never depend on partitioning.
Malformed input and division by zero return null, regardless of ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from debtlens.schemas import BILLIONS, MONEY, MONEY_SUM

# Spark's casts also accept non-ASCII digits and control characters, so validate the format first.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
# Values that are zero or underflow to zero, with exponents the cast would reject or take hours to process.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A *[+-]?(?:(?:0++\.?0*+|\.0++)[eE]\+?|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{4}})[0-9]++ *\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign. Returns null on malformed input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType = MONEY) -> Column:
    """Parse plain or scientific notation, rounding half away from zero. Returns null on malformed input or overflow."""
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type.simpleString())),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), Decimal(0)),
    )


def to_rounded_billions(amount: Column) -> Column:
    """Convert a single amount to billions, rounded to the fact table's precision."""
    return (amount * F.lit(Decimal("1e-9"))).cast(BILLIONS)


def to_billions(amount: Column) -> Column:
    """Convert an amount or a sum to billions without rounding."""
    return amount.cast("double") / 1e9


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts or partial sums, always returning the ``MONEY_SUM`` type."""
    return F.sum(amount).cast(MONEY_SUM)


def divide_money(amount: Column, divisor: Column) -> Column:
    """Divide ``amount`` by ``divisor``, rounding half away from zero. Plain decimal division would round twice."""
    unit = F.lit(Decimal("0.0001"))
    remainder = amount % (divisor * unit)
    adjustment = F.when(
        2 * F.abs(remainder) >= divisor * unit, F.signum(remainder).cast("int")
    ).otherwise(0)
    return (((amount - remainder) / divisor).cast(MONEY_SUM) + adjustment * unit).cast(
        MONEY_SUM
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division of two sums would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(amount: Column, total: Column) -> Column:
    return ratio(amount, total) * 100


def rounded_percent(amount: Column, total: Column) -> Column:
    """Compute a percentage, rounded half away from zero to four decimal places.

    The quotient is first truncated to five decimal places using exact arithmetic. Rounding the
    result of a decimal division would cause double rounding.
    """
    scaled = amount * 10**7
    truncated_quotient = F.try_divide(scaled - F.try_mod(scaled, total), total).cast(
        DecimalType(32, 0)
    )
    return (truncated_quotient * F.lit(Decimal("1e-5"))).try_cast(MONEY)


def share_exceeds(amount: Column, total: Column, threshold: float) -> Column:
    """Check ``amount / total > threshold`` using exact arithmetic. Returns false when ``total`` is zero."""
    threshold_fraction = Fraction(str(threshold))
    left = amount * threshold_fraction.denominator
    right = total * threshold_fraction.numerator
    return ((total > 0) & (left > right)) | ((total < 0) & (left < right))
