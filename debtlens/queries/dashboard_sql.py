"""The dashboard queries in DuckDB SQL."""

from debtlens.queries.common_sql import (
    DEBT,
    JOINED_STAR,
    TOTAL_DEBT_CODE_SQL,
    billions,
    money_text,
    fill_unknown,
    percent,
)


def _fill_unknown_labels(relation: str) -> str:
    label_exprs = f"{fill_unknown('region')} AS region, {fill_unknown('income_group')} AS income_group"
    return f"(SELECT * REPLACE ({label_exprs}) FROM {relation})"


def _expand_filter_options(relation: str, column: str, name: str) -> str:
    return f"(SELECT *, 'All' AS {name} FROM {relation} UNION ALL SELECT *, {column} FROM {relation} WHERE {column} <> 'All')"


_DEBT = _fill_unknown_labels(DEBT)
_OBSERVATIONS = _fill_unknown_labels(JOINED_STAR)
_DEBT_BY_REGION = _expand_filter_options(_DEBT, "region", "selected_region")
_BY_REGION = _expand_filter_options(_OBSERVATIONS, "region", "selected_region")
_BY_SELECTION = _expand_filter_options(_BY_REGION, "measure_type", "selected_measure")
_MEDIAN = "CAST(median(CAST(debt_value_usd AS DECIMAL(25, 5))) AS DOUBLE)"

REFRESH_DASHBOARD = f"""
WITH menus AS (
    SELECT list(DISTINCT year) AS years, list(DISTINCT selected_region) AS regions,
        list(DISTINCT selected_measure) AS measures
    FROM {_BY_SELECTION}
),
selections AS (
    SELECT year, selected_region, unnest(measures) AS selected_measure
    FROM (SELECT *, unnest(regions) AS selected_region FROM (SELECT *, unnest(years) AS year FROM menus))
),
debt AS (
    SELECT year, selected_region, sum(debt_value_usd) AS total, count(DISTINCT country_code) AS debtors,
        {_MEDIAN} AS middle
    FROM {_BY_REGION} WHERE indicator_code = {TOTAL_DEBT_CODE_SQL} GROUP BY ALL
),
series AS (
    SELECT year, selected_region, selected_measure, count(DISTINCT indicator_code) AS codes
    FROM {_BY_SELECTION} GROUP BY ALL
)
SELECT year, selected_region AS region, selected_measure AS measure_type, coalesce(total, 0) AS total_external_debt_usd,
    coalesce(debtors, 0) AS country_count, coalesce(codes, 0) AS indicator_count, middle AS median_country_debt_usd
FROM selections
LEFT JOIN debt USING (year, selected_region)
LEFT JOIN series USING (year, selected_region, selected_measure)
"""

FILTER_OPTIONS = f"""
WITH years AS (SELECT DISTINCT year FROM {JOINED_STAR}),
labels AS (
    SELECT 'region' AS facet, region AS option_value FROM {_OBSERVATIONS}
    UNION SELECT 'measure_type', measure_type FROM {JOINED_STAR} WHERE measure_type IS NOT NULL
    UNION SELECT unnest(['region', 'measure_type']), 'All'
)
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY option_value <> 'All', option_value) AS position,
    option_value, option_value = 'All' AS is_default
FROM labels
UNION ALL SELECT 'year', row_number() OVER (ORDER BY year DESC), CAST(year AS VARCHAR),
    year = (SELECT coalesce(max(year) FILTER (year = 2022), max(year)) FROM years)
FROM years
"""

SLICE_OBSERVATIONS = f"""
SELECT debt_id, country_code, country_name, short_name, region, income_group, lending_category,
    indicator_code AS series_code, indicator_name AS series_name, measure_type, year, debt_value_usd, value_billions_usd
FROM {_OBSERVATIONS} WHERE year = 2022 AND region = 'Amber Coast & Isles' AND measure_type = 'debt_stock'
"""

SLICE_KPIS = f"""
SELECT *, {money_text("total_external_debt_usd", 1)} AS total_text, format('{{:,}}', country_count) AS countries_text,
    format('{{:,}}', indicator_count) AS indicators_text, {money_text("median_country_debt_usd", 1)} AS median_text
FROM (
    SELECT coalesce(sum(debt_value_usd), 0) AS total_external_debt_usd, count(DISTINCT country_code) AS country_count,
        (SELECT count(DISTINCT indicator_code) FROM {JOINED_STAR} WHERE year = 2022) AS indicator_count,
        {_MEDIAN} AS median_country_debt_usd
    FROM {JOINED_STAR} WHERE year = 2022 AND indicator_code = {TOTAL_DEBT_CODE_SQL}
)
"""

SLICE_DETAIL = f"""
SELECT country_name, country_code, region, income_group, year, debt_value_usd, value_billions_usd
FROM {_DEBT} WHERE year = 2022 ORDER BY debt_value_usd DESC
"""

SLICE_TOP_COUNTRIES = f"""
SELECT year, selected_region,
    row_number() OVER (PARTITION BY year, selected_region ORDER BY debt_value_usd DESC, debt_id) AS position,
    country_name, region, debt_value_usd, value_billions_usd
FROM {_DEBT_BY_REGION} QUALIFY position <= 15
"""

SLICE_TOP_INDICATORS = f"""
SELECT year, selected_region, selected_measure,
    row_number() OVER (
        PARTITION BY year, selected_region, selected_measure ORDER BY total DESC, indicator_name, measure_type
    ) AS position,
    indicator_name AS series_name, measure_type, total AS debt_value_usd, {billions("total")} AS value_billions_usd
FROM (
    SELECT year, selected_region, selected_measure, indicator_name, measure_type, sum(debt_value_usd) AS total
    FROM {_BY_SELECTION} WHERE measure_type IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 12
"""

TREND_COUNTRY_OPTIONS = (
    f"SELECT DISTINCT selected_region, country_name FROM {_DEBT_BY_REGION} ORDER BY ALL"
)

DEFAULT_TREND_COUNTRIES = f"""
SELECT DISTINCT year AS selected_year, selected_region, country_name FROM ({SLICE_TOP_COUNTRIES})
WHERE position <= 5 ORDER BY ALL
"""

COUNTRY_TRENDS = f"""
SELECT selected_year, selected_region, country_name, year, value_billions_usd
FROM ({DEFAULT_TREND_COUNTRIES}) JOIN {_DEBT_BY_REGION} USING (selected_region, country_name)
"""

SLICE_REGION_TOTALS = f"""
SELECT year, region, total AS debt_value_usd, {billions("total")} AS value_billions_usd,
    {percent("total", "sum(total) OVER (PARTITION BY year)")} AS share_pct
FROM (SELECT year, region, sum(debt_value_usd) AS total FROM {_DEBT} GROUP BY ALL) ORDER BY year, total DESC
"""

ANSWER_DASHBOARD_SELECTION = f"""
WITH opening AS (SELECT coalesce(max(year) FILTER (year = 2022), max(year)) AS year FROM {JOINED_STAR}),
debt AS (SELECT * FROM {_OBSERVATIONS} WHERE indicator_code = {TOTAL_DEBT_CODE_SQL}),
shown AS (
    SELECT *, row_number() OVER (ORDER BY debt_value_usd DESC, debt_id) AS place FROM debt JOIN opening USING (year)
)
SELECT 'kpis' AS panel, CAST(NULL AS INTEGER) AS position,
    unnest(['total_external_debt_usd', 'country_count', 'indicator_count', 'median_country_debt_usd']) AS label,
    CAST(NULL AS VARCHAR) AS category, year,
    unnest([CAST(total_external_debt_usd AS DOUBLE), country_count, indicator_count, median_country_debt_usd]) AS value
FROM ({REFRESH_DASHBOARD}) JOIN opening USING (year) WHERE region = 'All' AND measure_type = 'All'
UNION ALL SELECT 'top_countries', place, country_name, region, year, debt_value_usd FROM shown WHERE place <= 15
UNION ALL SELECT 'detail', NULL, country_name, region, year, debt_value_usd FROM shown
UNION ALL SELECT 'regions', NULL, region, NULL, year, sum(debt_value_usd) FROM shown GROUP BY region, year
UNION ALL SELECT 'top_indicators', position, series_name, measure_type, year, debt_value_usd
FROM ({SLICE_TOP_INDICATORS}) JOIN opening USING (year) WHERE selected_region = 'All' AND selected_measure = 'All'
UNION ALL SELECT 'trend', NULL, country_name, NULL, year, value_billions_usd
FROM debt WHERE country_name IN (SELECT country_name FROM shown WHERE place <= 5)
UNION ALL SELECT DISTINCT 'trend_options', NULL, country_name, NULL, (SELECT year FROM opening), NULL FROM debt
"""
