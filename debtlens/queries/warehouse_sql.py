"""The warehouse queries in DuckDB SQL."""

from debtlens.queries.common_sql import JOINED_STAR, number

_LENGTHS = {
    "stage_countries": {
        "country_code": 6,
        "country_name": 160,
        "short_name": 160,
        "region": 120,
        "income_group": 80,
        "lending_category": 40,
        "currency_unit": 80,
    },
    "stage_indicators": {
        "indicator_code": 50,
        "indicator_name": 255,
        "measure_type": 80,
        "topic": 255,
        "source": 255,
    },
    "stage_debt_data": {"country_code": 6, "indicator_code": 50},
}
_NUMBER_TYPES = {
    "debt_id": "BIGINT",
    "year": "SMALLINT",
    "debt_value_usd": "DECIMAL(24, 4)",
    "value_billions_usd": "DECIMAL(20, 8)",
}
_MANDATORY = {
    "stage_countries": ["country_code", "country_name"],
    "stage_indicators": ["indicator_code", "indicator_name"],
    "stage_debt_data": ["country_code", "indicator_code", *_NUMBER_TYPES],
}


def _unfit(table: str) -> dict[str, str]:
    checks = {
        column: f"length({column}) > {limit}"
        for column, limit in _LENGTHS[table].items()
    }
    if table == "stage_debt_data":
        checks |= {
            c: f"({c} IS NOT NULL AND {number(c, sql_type)} IS NULL)"
            for c, sql_type in _NUMBER_TYPES.items()
        }
    return checks


def _judged(table: str, key: str, orphan_condition: str = "false") -> str:
    null_condition = " OR ".join(f"{column} IS NULL" for column in _MANDATORY[table])
    return f"""
        SELECT *, CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN count(*) OVER (PARTITION BY flaw, {key}) > 1 THEN 'duplicate'
            WHEN {orphan_condition} THEN 'orphan' ELSE 'loaded' END AS outcome
        FROM (
            SELECT *, CASE WHEN {null_condition} THEN 'missing'
                WHEN {" OR ".join(_unfit(table).values())} THEN 'domain' END AS flaw
            FROM {table}
        )"""


_IS_ORPHAN = """country_code NOT IN (SELECT country_code FROM country_rows WHERE outcome = 'loaded')
    OR indicator_code NOT IN (SELECT indicator_code FROM indicator_rows WHERE outcome = 'loaded')"""

LOAD_STAR_SCHEMA = f"""
WITH country_rows AS ({_judged("stage_countries", "country_code")}),
indicator_rows AS ({_judged("stage_indicators", "indicator_code")}),
fact_rows AS ({_judged("stage_debt_data", number("debt_id", "BIGINT"), _IS_ORPHAN)})
SELECT 'debt_data' AS table_name, outcome, count(*) AS row_count,
    sum({number("debt_value_usd")}) FILTER (outcome = 'loaded') AS value_sum_usd FROM fact_rows GROUP BY outcome
UNION ALL SELECT 'countries', outcome, count(*), NULL FROM country_rows GROUP BY outcome
UNION ALL SELECT 'indicators', outcome, count(*), NULL FROM indicator_rows GROUP BY outcome
"""

CHECK_PRIMARY_KEYS = f"""
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stage_countries' AS table_name, country_code AS key_value FROM stage_countries
    UNION ALL SELECT 'stage_indicators', indicator_code FROM stage_indicators
    UNION ALL SELECT 'stage_debt_data', coalesce(CAST({number("debt_id", "BIGINT")} AS VARCHAR), debt_id)
    FROM stage_debt_data
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'country_code' AS column_name, country_code AS missing_code, count(*) AS row_count
FROM stage_debt_data ANTI JOIN stage_countries USING (country_code)
WHERE country_code IS NOT NULL GROUP BY country_code
UNION ALL SELECT 'indicator_code', indicator_code, count(*)
FROM stage_debt_data ANTI JOIN stage_indicators USING (indicator_code)
WHERE indicator_code IS NOT NULL GROUP BY indicator_code
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
        count(*) AS row_count FROM {table}"""
    for table, columns in _MANDATORY.items()
    for column in columns
)

CHECK_COLUMN_DOMAINS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER ({violation_condition}) AS violation_count FROM {table}"""
    for table in _LENGTHS
    for column, violation_condition in _unfit(table).items()
)

CHECK_OBSERVATION_GRAIN = """
SELECT country_code, indicator_code, year, count(*) AS row_count, count(DISTINCT debt_value_usd) AS distinct_values,
    min(debt_value_usd) AS minimum_usd, max(debt_value_usd) AS maximum_usd, min(debt_id) AS first_debt_id
FROM debt_data GROUP BY ALL HAVING count(*) > 1
"""

EXPORT_LONG_TABLE = f"""
SELECT debt_id, nullif(country_code, '') AS country_code, nullif(country_name, '') AS country_name,
    nullif(short_name, '') AS short_name, nullif(region, '') AS region, nullif(income_group, '') AS income_group,
    nullif(lending_category, '') AS lending_category, nullif(indicator_code, '') AS series_code,
    nullif(indicator_name, '') AS series_name, nullif(measure_type, '') AS measure_type,
    year, debt_value_usd, value_billions_usd
FROM {JOINED_STAR}
"""

WRITE_PARTITIONED_FACT = """
SELECT year, indicator_code, count(*) AS row_count, count(DISTINCT country_code) AS country_count,
    sum(debt_value_usd) AS value_sum_usd, min(debt_id) AS first_debt_id, max(debt_id) AS last_debt_id
FROM debt_data GROUP BY ALL
"""
