"""Rules for filtering and classifying debt series by name, and for bucketing debtors by amount."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.config import HIGH_DEBT_USD, MEDIUM_DEBT_USD, TOTAL_DEBT_CODE

# The name of a debt series in current USD must contain this unit and at least one of these terms.
DOLLAR_UNIT = "current us$"
DEBT_TERMS = (
    "debt",
    "principal",
    "interest payments",
    "disbursements",
    "commitments",
    "imf credit",
    "public and publicly guaranteed",
    "private nonguaranteed",
    "official creditors",
    "bilateral creditors",
    "multilateral creditors",
    "commercial banks",
    "bonds",
    "suppliers",
)

# Measure types and the phrases that identify them. The first matching rule takes precedence.
TOTAL_DEBT_MEASURE = "total_external_debt_stock"
MEASURE_RULES = (
    ("debt_service", ("debt service",)),
    ("debt_stock", ("debt stock",)),
    ("principal_repayment", ("principal repayments",)),
    ("interest_payment", ("interest payments",)),
    ("disbursement", ("disbursements",)),
    ("commitment", ("commitments",)),
    ("net_flow", ("net flows", "net transfers")),
    ("imf_credit", ("imf credit",)),
    ("debt_relief", ("debt forgiveness", "debt reduction")),
)
OTHER_MEASURE = "other_debt_monetary"


def contains_any(name: Column, phrases: Sequence[str]) -> Column:
    """Check whether the lowercased name contains any of the ASCII phrases.

    Uses a single regex so that a filter evaluates ``name`` once rather than once per phrase.
    """
    pattern = "|".join(re.escape(phrase.lower()) for phrase in phrases)
    # The Kelvin sign is the only non-ASCII character that lowercases to an ASCII letter.
    return name.rlike("(?i)" + pattern.replace("k", "[k\u212a]"))


def is_debt_series(
    name: Column, unit: str = DOLLAR_UNIT, terms: Sequence[str] = DEBT_TERMS
) -> Column:
    """Check whether a series is debt-related and measured in current USD. Returns null for a null name."""
    return contains_any(name, [unit]) & contains_any(name, terms)


def measure_type(
    code: Column,
    name: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = MEASURE_RULES,
) -> Column:
    """Derive the measure type of a series from its code and name."""
    label = F.when(code == TOTAL_DEBT_CODE, TOTAL_DEBT_MEASURE)
    for measure, phrases in rules:
        label = label.when(contains_any(name, phrases), measure)
    return label.otherwise(OTHER_MEASURE)


def debt_category(
    amount: Column,
    high_threshold: int = HIGH_DEBT_USD,
    medium_threshold: int = MEDIUM_DEBT_USD,
) -> Column:
    """Classify an amount as high, medium or low debt. Thresholds are inclusive lower bounds."""
    return (
        F.when(amount >= high_threshold, "High Debt")
        .when(amount >= medium_threshold, "Medium Debt")
        .otherwise("Low Debt")
    )
