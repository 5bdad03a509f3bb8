"""Tests for column expressions, using plain Python as the reference."""

import re
import sys
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from debtlens.functions import formatting, measures, numbers, text
from debtlens.operators.cleaning import normalize_cells
from debtlens.schemas import YEAR
from debtlens.session import session_settings
from tests.comparison import collect_rows
from tests.samples import TOTAL, make_df

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(F.col("x"))))]


def test_whitespace_characters_match_python():
    assert set(text.WHITE_SPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }


@property_test_settings
@given(st.lists(st.text(text.WHITE_SPACE + "a\xe0\x00\u200b\U0001f30d"), min_size=50))
def test_trimming_matches_python(spark, texts):
    assert evaluate_expression(spark, text.trimmed, texts) == [
        value.strip() for value in texts
    ]


def test_null_markers_are_matched_only_before_trimming(spark):
    cells = [*text.NULL_MARKERS, None, " NA", "  ", "na"]
    actual = collect_rows(
        normalize_cells(
            make_df(spark, "`odd.name` string", [(cell,) for cell in cells])
        )
    )
    assert [cell for (cell,) in actual] == [None] * (len(cells) - 3) + ["NA", "", "na"]


def test_snake_case_is_consistent_for_strings_and_columns(spark):
    expected = {
        "Counterpart-Area Name": "counterpart_area_name",
        "2010": "2010",
        "R\xe9vision (no.)": "r_vision_no",
        "__Scale %": "scale",
        "%": "",
    }
    assert [text.to_snake_case(header) for header in expected] == list(
        expected.values()
    )
    assert evaluate_expression(spark, text.snake_case, expected) == list(
        expected.values()
    )


def parse_in_python(cell):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell):
        return None
    number = Decimal(cell)
    if number.copy_abs() >= Decimal("99999999999999999999.99995"):
        return None
    return number.quantize(Decimal("1e-4"), ROUND_HALF_UP, Context(prec=40))


NUMBER_LIKE_TEXT_STRATEGY = st.from_regex(
    r"[ +-]?[0-9]{0,22}[.,]?[0-9]{0,45}([eE][+-]?[0-9]{0,7})?[d \n]?", fullmatch=True
)


@property_test_settings
@given(st.lists(NUMBER_LIKE_TEXT_STRATEGY, min_size=30))
def test_decimal_parsing_matches_python(spark, cells):
    assert evaluate_expression(spark, numbers.parse_decimal, cells) == [
        parse_in_python(cell) for cell in cells
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_extreme_numbers_does_not_fail_or_hang(spark, ansi):
    cells = [
        "0e99",
        "0.0E+999999999",
        "1e-999999999",
        "-5e-9999",
        "1e999999999",
        "1" * 400,
        "0." + "0" * 400 + "1e401",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, numbers.parse_decimal, cells) == [
            0,
            0,
            0,
            0,
            None,
            None,
            1,
        ]


def test_integer_parsing(spark):
    expected = {
        "007": 7,
        " +7 ": 7,
        "-32768": -32768,
        "32768": None,
        "8.0": None,
        "": None,
        "\t7": None,
        "1e3": None,
    }
    assert evaluate_expression(
        spark, lambda x: numbers.parse_integer(x, YEAR), expected
    ) == list(expected.values())


def test_percentages_are_rounded_once_and_compared_exactly(spark):
    pairs = [
        ("1", "2000000"),
        ("-1", "2000000"),
        ("1000000000", "2000000000000000.0001"),
        ("5", "100"),
        ("-6", "-100"),
    ]
    pairs += [
        ("500000000000000.0001", "10000000000000000"),
        ("9" * 13, "0.0001"),
        ("6", "-100"),
        ("1", "3"),
    ]
    amounts = [tuple(map(Decimal, pair)) for pair in [*pairs, ("1", "0")]]
    df = make_df(spark, "part decimal(24,4), whole decimal(34,4)", amounts)
    numerator = F.col("part")
    denominator = F.col("whole")
    actual = collect_rows(
        df.select(
            numbers.rounded_percent(numerator, denominator),
            numbers.share_exceeds(numerator, denominator, 0.05),
        )
    )

    def compute_expected(share):
        scaled_share = int(abs(share) * 10**6 + Fraction(1, 2))
        return Decimal(scaled_share if share > 0 else -scaled_share).scaleb(
            -4
        ), share > Fraction(1, 20)

    assert actual == [
        *(compute_expected(Fraction(a) / Fraction(b)) for a, b in pairs),
        (None, False),
    ]


def test_classify_measure_uses_first_matching_rule(spark):
    expected = {
        "Debt service on the debt stock": "debt_service",
        "EXTERNAL DEBT STOCKS, long-term": "debt_stock",
        "Debt stock reduction": "debt_stock",
        "Principal repayments and interest payments": "principal_repayment",
        "Interest payments, total": "interest_payment",
        "Disbursements of commitments": "disbursement",
        "Commitments": "commitment",
        "Net transfers of IMF credit": "net_flow",
        "Use of IMF credit": "imf_credit",
        "Debt forgiveness grants": "debt_relief",
        "Principal forgiven": "other_debt_monetary",
    }
    assert evaluate_expression(
        spark, lambda name: measures.measure_type(F.lit("S1"), name), expected
    ) == list(expected.values())
    labels = evaluate_expression(
        spark, lambda name: measures.measure_type(F.lit(TOTAL), name), expected
    )
    assert set(labels) == {"total_external_debt_stock"}


def test_is_debt_series_requires_usd_unit_and_debt_term(spark):
    matching_names = [f"{term.upper()} (Current US$)" for term in measures.DEBT_TERMS]
    assert all(evaluate_expression(spark, measures.is_debt_series, matching_names))
    non_matching_names = [
        "Income (current US$)",
        "Debt (current USD)",
        "Debt, current us",
        None,
    ]
    assert not any(
        evaluate_expression(spark, measures.is_debt_series, non_matching_names)
    )


@pytest.mark.parametrize("decimals", [1, 2])
def test_format_billions_rounds_ties_like_python(spark, decimals):
    values = [
        Decimal(step * 5).scaleb(-3) + base
        for step in range(-600, 600)
        for base in (0, 1_234_567)
    ]
    values += [Decimal("-0.00000001"), Decimal("999999999999.99999999")]
    actual = evaluate_expression(
        spark,
        lambda x: formatting.format_billions(x, decimals),
        values,
        "decimal(20,8)",
    )
    assert actual == [f"${float(value):,.{decimals}f}B" for value in values]


def test_percent_and_count_formatting(spark):
    percentages = evaluate_expression(
        spark, formatting.percent_text, [-1234.5, 68.7509, None], "double"
    )
    assert percentages == ["-1,234.50%", "68.75%", None]
    assert evaluate_expression(
        spark, formatting.count_text, [0, 1234567], "bigint"
    ) == ["0", "1,234,567"]
