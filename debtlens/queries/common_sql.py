"""DuckDB SQL fragments shared across query modules."""

TOTAL_DEBT_CODE_SQL = "'DT.DOD.DECT.CD'"

# Total-debt facts joined to the country dimension, and all facts joined to both dimensions.
DEBT = f"(SELECT * FROM debt_data JOIN countries USING (country_code) WHERE indicator_code = {TOTAL_DEBT_CODE_SQL})"
DEBT_2022 = f"(SELECT * FROM {DEBT} WHERE year = 2022)"
JOINED_STAR = "(SELECT * FROM debt_data JOIN countries USING (country_code) JOIN indicators USING (indicator_code))"

AMOUNTS = """(
    SELECT country_code, indicator_code, CAST(year AS INTEGER) AS year, sum(debt_value_usd) AS debt_value_usd
    FROM debt_data GROUP BY ALL
)"""

_NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def nullify_markers(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {_NULL_MARKERS} THEN {text} END"


def normalize_text(text: str) -> str:
    return trim_whitespace(nullify_markers(text))


def fill_unknown(text: str) -> str:
    return f"coalesce(nullif({text}, ''), 'Unknown')"


def number(text: str, sql_type: str = "DECIMAL(24, 4)") -> str:
    pattern = (
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
        if sql_type.startswith("DECIMAL")
        else r" *[+-]?\d+ *"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def decimal_billions(amount: str) -> str:
    return f"CAST({amount} * 0.000000001 AS DECIMAL(20, 8))"


def billions(amount: str) -> str:
    return f"CAST({amount} AS DOUBLE) / 1e9"


def percent(numerator: str, denominator: str) -> str:
    return (
        f"CAST({numerator} AS DOUBLE) / CAST(nullif({denominator}, 0) AS DOUBLE) * 100"
    )


def money_text(amount: str, decimals: int = 2) -> str:
    return f"format('${{:,.{decimals}f}}B', {billions(amount)})"


def debt_category(amount: str) -> str:
    return f"""CASE WHEN {amount} >= 100000000000 THEN 'High Debt'
        WHEN {amount} >= 10000000000 THEN 'Medium Debt' ELSE 'Low Debt' END"""
