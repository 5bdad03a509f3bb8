"""DuckDB SQL equivalents of the summary and report queries."""

from debtlens.queries.common_sql import (
    DEBT,
    DEBT_2022,
    JOINED_STAR,
    TOTAL_DEBT_CODE_SQL,
    billions,
    money_text,
    percent,
)

_SUMS = f"sum(debt_value_usd) AS debt_value_usd, {billions('sum(debt_value_usd)')} AS value_billions_usd"
_JOINED_DEBT_2022 = f"(SELECT * FROM {JOINED_STAR} WHERE year = 2022 AND indicator_code = {TOTAL_DEBT_CODE_SQL})"


def _series_totals(relation: str) -> str:
    return f"""SELECT indicator_code AS series_code, indicator_name AS series_name, measure_type, {_SUMS}
        FROM {relation} WHERE year = 2022 AND measure_type IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1"""


def _region_totals(debt: str) -> str:
    return f"SELECT region, {_SUMS} FROM {debt} WHERE region IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"


def _ranked_table(
    subquery: str, label_columns: str, tiebreaker: str, amount_alias: str
) -> str:
    return f"""SELECT row_number() OVER (ORDER BY debt_value_usd DESC, {tiebreaker}) AS position, {label_columns},
        {money_text("debt_value_usd")} AS {amount_alias} FROM ({subquery}) ORDER BY position"""


def _period_change(trend: str) -> str:
    return f"""SELECT *, {percent("last_usd - first_usd", "first_usd")} AS change_pct FROM (
        SELECT min(year) AS first_year, max(year) AS last_year, arg_min(debt_value_usd, year) AS first_usd,
            arg_max(debt_value_usd, year) AS last_usd FROM ({trend}))"""


def _format_percent(value: str) -> str:
    return f"format('{{:,.2f}}%', {value})"


TOP_COUNTRIES = f"""
SELECT country_name, country_code, region, income_group, year, debt_value_usd, value_billions_usd
FROM {DEBT_2022} ORDER BY debt_value_usd DESC, debt_id LIMIT 20
"""

INDICATOR_TOTALS = _series_totals("debt_data JOIN indicators USING (indicator_code)")

REGION_TOTALS = _region_totals(DEBT_2022)

GLOBAL_TREND = f"SELECT year, {_SUMS} FROM debt_data WHERE indicator_code = {TOTAL_DEBT_CODE_SQL} GROUP BY 1 ORDER BY 1"

HEADLINE_SUMMARY = f"""
WITH largest_series AS ({_series_totals(JOINED_STAR)} LIMIT 1)
SELECT CAST(2022 AS SMALLINT) AS main_year,
    (SELECT count(*) FROM {JOINED_STAR}) AS row_count,
    (SELECT count(DISTINCT country_code) FROM {JOINED_STAR}) AS country_count,
    (SELECT count(DISTINCT indicator_code) FROM {JOINED_STAR}) AS indicator_count,
    coalesce(sum(debt_value_usd), 0) AS total_external_debt_usd,
    {billions("coalesce(sum(debt_value_usd), 0)")} AS total_external_debt_billions_usd,
    first(country_name ORDER BY debt_value_usd DESC, debt_id) AS top_country,
    {billions("max(debt_value_usd)")} AS top_country_debt_billions_usd,
    first(country_name ORDER BY debt_value_usd, debt_id) AS lowest_country,
    {billions("min(debt_value_usd)")} AS lowest_country_debt_billions_usd,
    (SELECT series_name FROM largest_series) AS top_indicator,
    (SELECT value_billions_usd FROM largest_series) AS top_indicator_billions_usd
FROM {_JOINED_DEBT_2022}
"""

TOP_N_CONCENTRATION = f"""
SELECT *, {percent("top_usd", "total_usd")} AS top_share_pct FROM (
    SELECT coalesce(sum(debt_value_usd) FILTER (place <= 10), 0) AS top_usd,
        coalesce(sum(debt_value_usd), 0) AS total_usd
    FROM (SELECT *, row_number() OVER (ORDER BY debt_value_usd DESC) AS place
          FROM debt_data WHERE year = 2022 AND indicator_code = {TOTAL_DEBT_CODE_SQL})
)
"""

_TOTAL_2022 = f"(SELECT sum(debt_value_usd) FROM {DEBT_2022})"

LEADING_REGION_SHARE = f"""
SELECT region, value_billions_usd, {percent("debt_value_usd", _TOTAL_2022)} AS share_pct FROM ({REGION_TOTALS} LIMIT 1)
"""

PERIOD_CHANGE = _period_change(GLOBAL_TREND)

KEY_METRICS = f"""
SELECT unnest(range(1, 8)) AS position,
    unnest(['Main reporting year', 'Processed rows', 'Countries', 'Indicators', 'Total external debt',
        'Highest-debt country', 'Lowest-debt country']) AS label,
    unnest(['2022', format('{{:,}}', row_count), format('{{:,}}', country_count), format('{{:,}}', indicator_count),
        {money_text("total_external_debt_usd")}, top_country, lowest_country]) AS value
FROM ({HEADLINE_SUMMARY})
"""

COUNTRY_LEAGUE_TABLE = (
    f"{_ranked_table(DEBT_2022, 'country_name, region', 'debt_id', 'debt')} LIMIT 10"
)

REGION_TABLE = _ranked_table(REGION_TOTALS, "region", "region", "debt")

INDICATOR_TABLE = f"{_ranked_table(INDICATOR_TOTALS, 'series_name, measure_type', 'series_code', 'value')} LIMIT 10"

BUILD_DEBT_REPORT = f"""
SELECT 'key_metrics' AS section, position, label, CAST(NULL AS VARCHAR) AS detail, value FROM ({KEY_METRICS})
UNION ALL SELECT 'countries', * FROM ({_ranked_table(_JOINED_DEBT_2022, "country_name, region", "debt_id", "value")} LIMIT 10)
UNION ALL SELECT 'regions', * FROM ({_ranked_table(_region_totals(_JOINED_DEBT_2022), "region, NULL", "region", "value")})
UNION ALL SELECT 'indicators', *
FROM ({_ranked_table(_series_totals(JOINED_STAR), "series_name, measure_type", "series_code", "value")} LIMIT 10)
"""

FORMAT_MEASURES = """
SELECT debt_id, format('${:,.2f}B', nearest) AS report_text, format('${:,.1f}B', nearest) AS dashboard_text
FROM (SELECT debt_id, CAST(CAST(value_billions_usd AS VARCHAR) AS DOUBLE) AS nearest FROM debt_data)
"""

# Subjects and formatted values for the five findings, excluding the narrative text.
FINDING_FIGURES = f"""
WITH largest AS (SELECT * FROM {DEBT_2022} ORDER BY debt_value_usd DESC, debt_id LIMIT 10)
SELECT 1 AS position, '2022' AS subject, {money_text(f"coalesce({_TOTAL_2022}, 0)")} AS money_text,
    CAST(NULL AS VARCHAR) AS percent_text
UNION ALL SELECT 2, first(country_name ORDER BY debt_value_usd DESC, debt_id), {money_text("max(debt_value_usd)")}, NULL
FROM largest
UNION ALL SELECT 3, 'top 10', NULL, {_format_percent(percent("sum(debt_value_usd)", _TOTAL_2022))} FROM largest
UNION ALL SELECT 4, max(region), {money_text("max(debt_value_usd)")},
    {_format_percent(percent("max(debt_value_usd)", _TOTAL_2022))}
FROM ({REGION_TOTALS} LIMIT 1)
UNION ALL SELECT 5, first_year || ' to ' || last_year, NULL, {_format_percent("change_pct")}
FROM ({_period_change(f"SELECT year, {_SUMS} FROM {DEBT} GROUP BY 1")})
"""
