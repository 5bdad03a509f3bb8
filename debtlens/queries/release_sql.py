"""DuckDB SQL equivalents of the release queries."""

from debtlens.queries.common_sql import (
    TOTAL_DEBT_CODE_SQL,
    money_text,
    normalize_text,
    number,
    percent,
    decimal_billions,
    trim_whitespace,
)

_YEARS = [f"y{year}" for year in range(2010, 2023)]

_IS_DEBT_SERIES = """(contains(lower(series_name), 'current us$') AND regexp_matches(lower(series_name),
    'debt|principal|interest payments|disbursements|commitments|imf credit|public and publicly guaranteed|'
    || 'private nonguaranteed|official creditors|bilateral creditors|multilateral creditors|commercial banks|'
    || 'bonds|suppliers'))"""

_MEASURE_TYPE = f"""CASE
    WHEN series_code = {TOTAL_DEBT_CODE_SQL} THEN 'total_external_debt_stock'
    WHEN lower(series_name) LIKE '%debt service%' THEN 'debt_service'
    WHEN lower(series_name) LIKE '%debt stock%' THEN 'debt_stock'
    WHEN lower(series_name) LIKE '%principal repayments%' THEN 'principal_repayment'
    WHEN lower(series_name) LIKE '%interest payments%' THEN 'interest_payment'
    WHEN lower(series_name) LIKE '%disbursements%' THEN 'disbursement'
    WHEN lower(series_name) LIKE '%commitments%' THEN 'commitment'
    WHEN regexp_matches(lower(series_name), 'net flows|net transfers') THEN 'net_flow'
    WHEN lower(series_name) LIKE '%imf credit%' THEN 'imf_credit'
    WHEN regexp_matches(lower(series_name), 'debt forgiveness|debt reduction') THEN 'debt_relief'
    ELSE 'other_debt_monetary' END"""

_TRIMMED_WIDE = f"(SELECT {trim_whitespace('COLUMNS(*)')} FROM debt_wide)"


def _unpivot_years(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (header, cell), CAST(header[2:] AS SMALLINT) AS year, {number("cell")} AS debt_value_usd
        FROM (UNPIVOT {relation} ON {", ".join(_YEARS)} INTO NAME header VALUE cell)
        WHERE debt_value_usd IS NOT NULL
    )"""


_STAGES = f"""
WITH wide AS (SELECT {normalize_text("COLUMNS(*)")} FROM debt_wide),
country_rows AS (SELECT {normalize_text("COLUMNS(*)")} FROM country_meta),
series_rows AS (SELECT {normalize_text("COLUMNS(*)")} FROM series_meta),
deduplicated AS (SELECT DISTINCT * FROM wide),
selected AS (SELECT * FROM deduplicated WHERE counterpart_area_code = 'WLD' AND {_IS_DEBT_SERIES}),
observations AS (
    SELECT country_name, country_code, counterpart_area_name, counterpart_area_code, series_name, series_code,
        year, debt_value_usd, region, income_group, lending_category, currency_unit, short_name,
        topic, source, short_definition, {_MEASURE_TYPE} AS measure_type,
        {decimal_billions("debt_value_usd")} AS value_billions_usd
    FROM {_unpivot_years("selected")}
    JOIN country_rows c ON c.code = country_code
    LEFT JOIN series_rows s ON s.code = series_code
    WHERE region IS NOT NULL
),
panel AS (
    SELECT row_number() OVER (
        ORDER BY year, country_name, series_name, country_code, counterpart_area_name, series_code, debt_value_usd,
            region, income_group, lending_category, currency_unit, short_name, topic, source, short_definition
    ) AS debt_id, *
    FROM observations
)"""

CLEAN_DEBT_PANEL = f"{_STAGES} SELECT * FROM panel"

PROCESS_DEBT_RELEASE = f"""{_STAGES},
debt AS (SELECT * FROM panel WHERE series_code = {TOTAL_DEBT_CODE_SQL})
SELECT 'debt_cleaned_long' AS output_name, count(*) AS row_count, 13 AS column_count,
    sum(debt_value_usd) AS value_sum_usd FROM panel
UNION ALL SELECT 'debt_data', count(*), 6, sum(debt_value_usd) FROM panel
UNION ALL SELECT 'countries', count(*), 7, NULL FROM (SELECT DISTINCT country_code FROM panel)
UNION ALL SELECT 'indicators', count(*), 6, NULL FROM (SELECT DISTINCT series_code FROM panel)
UNION ALL SELECT 'top_countries_total_external_debt_2022', count(*), 7, sum(debt_value_usd)
    FROM (SELECT * FROM debt WHERE year = 2022 ORDER BY debt_value_usd DESC LIMIT 20)
UNION ALL SELECT 'indicator_totals_2022', count(DISTINCT (series_code, series_name, measure_type)), 5,
    sum(debt_value_usd) FROM panel WHERE year = 2022 AND series_code IS NOT NULL
UNION ALL SELECT 'region_total_external_debt_2022', count(DISTINCT region), 3, sum(debt_value_usd)
    FROM debt WHERE year = 2022
UNION ALL SELECT 'global_total_external_debt_trend', count(DISTINCT year), 3, sum(debt_value_usd) FROM debt
UNION ALL SELECT 'data_quality_summary', 1, 11, NULL
"""

BUILD_COUNTRY_DIMENSION = f"""{_STAGES}
SELECT country_code, country_name, short_name, region, income_group, lending_category, currency_unit
FROM panel WHERE debt_id IN (SELECT min(debt_id) FROM panel GROUP BY country_code)
ORDER BY country_name
"""

BUILD_INDICATOR_DIMENSION = f"""{_STAGES}
SELECT series_code AS indicator_code, series_name AS indicator_name, measure_type, topic, source, short_definition
FROM panel WHERE debt_id IN (SELECT min(debt_id) FROM panel GROUP BY series_code)
ORDER BY indicator_name
"""

BUILD_FACT_TABLE = f"""{_STAGES}
SELECT debt_id, country_code, series_code AS indicator_code, year, debt_value_usd, value_billions_usd FROM panel
"""

_LONG_COLUMNS = """country_code, country_name, short_name, region, income_group, lending_category,
    series_code, series_name, measure_type, year, debt_value_usd, value_billions_usd"""

BUILD_LONG_TABLE = f"{_STAGES} SELECT debt_id, {_LONG_COLUMNS} FROM panel"

STREAM_CLEAN_PANEL = f"{_STAGES} SELECT {_LONG_COLUMNS} FROM observations"

QUALITY_PROFILE = f"""{_STAGES}
SELECT (SELECT count(*) FROM debt_wide) AS raw_rows,
    (SELECT count(*) FROM deduplicated) AS deduplicated_rows,
    (SELECT count(*) FROM selected) AS filtered_rows,
    26 AS column_count, '2010' AS year_start, '2022' AS year_end, count(*) AS cleaned_rows,
    count(DISTINCT country_code) AS countries, count(DISTINCT series_code) AS indicators,
    count(*) - count(debt_value_usd) AS missing_values_after_cleaning
FROM observations
"""

CLEAN_WIDE_ROWS = f"{_STAGES} SELECT * FROM deduplicated"

SELECT_DEBT_SERIES = f"SELECT * FROM {_TRIMMED_WIDE} WHERE counterpart_area_code = 'WLD' AND {_IS_DEBT_SERIES}"

CLASSIFY_MEASURES = f"""
SELECT series_code, series_name, {_MEASURE_TYPE} AS measure_type, count(*) AS row_count
FROM {_TRIMMED_WIDE} WHERE series_name IS NOT NULL GROUP BY series_code, series_name
"""

UNPIVOT_YEAR_VALUES = f"""
SELECT country_code, counterpart_area_code, series_code, year, debt_value_usd,
    {decimal_billions("debt_value_usd")} AS value_billions_usd
FROM {_unpivot_years(_TRIMMED_WIDE)}
"""

ENRICH_WITH_METADATA = f"""{_STAGES}
SELECT country_code, counterpart_area_code, series_code, region, income_group, lending_category, currency_unit,
    short_name, topic, source, short_definition
FROM wide JOIN country_rows c ON c.code = country_code LEFT JOIN series_rows s ON s.code = series_code
WHERE region IS NOT NULL
"""

DROPPED_ROWS_AUDIT = f"""{_STAGES},
judged AS (
    SELECT country_code, CASE
        WHEN row_number() OVER (PARTITION BY wide) > 1 THEN 'duplicate'
        WHEN counterpart_area_code IS DISTINCT FROM 'WLD' THEN 'other_counterpart'
        WHEN {_IS_DEBT_SERIES} IS NOT TRUE THEN 'other_series'
        WHEN coalesce({", ".join(map(number, _YEARS))}) IS NULL THEN 'no_values'
        WHEN NOT EXISTS (SELECT 1 FROM country_rows WHERE code = country_code) THEN 'no_metadata'
        WHEN NOT EXISTS (SELECT 1 FROM country_rows WHERE code = country_code AND region IS NOT NULL) THEN 'no_region'
        ELSE 'kept' END AS outcome
    FROM wide
)
SELECT outcome, count(*) AS row_count, count(DISTINCT country_code) AS country_count FROM judged GROUP BY outcome
"""

_CREDITOR_AMOUNTS = f"""(
    SELECT country_code, series_code, upper(counterpart_area_code) AS counterpart, year, max(debt_value_usd) AS amount
    FROM {_unpivot_years(_TRIMMED_WIDE)}
    WHERE country_code <> '' AND series_code <> '' AND counterpart_area_code <> ''
    GROUP BY ALL
)"""

CREDITOR_POSITIONS = f"""
WITH debt AS (
    SELECT * FROM {_CREDITOR_AMOUNTS}
    WHERE series_code = {TOTAL_DEBT_CODE_SQL}
        AND country_code IN (SELECT {normalize_text("code")} FROM country_meta WHERE {normalize_text("region")} IS NOT NULL)
)
SELECT claim.counterpart AS creditor_code, claim.year, count(*) AS debtor_count, sum(claim.amount) AS claims_usd,
    {percent("sum(claim.amount)", "sum(sum(claim.amount)) OVER (PARTITION BY claim.year)")} AS share_pct,
    first(claim.country_code ORDER BY claim.amount DESC, claim.country_code) AS top_debtor_code,
    max(claim.amount) AS top_debtor_usd, sum(claim.amount) - max(own.amount) AS net_usd
FROM debt claim
LEFT JOIN debt own ON own.country_code = claim.counterpart AND own.year = claim.year AND own.counterpart = 'WLD'
WHERE claim.counterpart <> 'WLD'
GROUP BY claim.counterpart, claim.year
"""

REPORT_FROM_RELEASE = f"""{_STAGES},
debt AS (SELECT * FROM panel WHERE series_code = {TOTAL_DEBT_CODE_SQL} AND year = 2022),
sections AS (
    SELECT 'countries' AS section, row_number() OVER (ORDER BY debt_value_usd DESC, debt_id) AS position,
        country_name AS label, region AS detail, debt_value_usd AS amount
    FROM debt
    UNION ALL SELECT 'regions', row_number() OVER (ORDER BY sum(debt_value_usd) DESC, region), region, NULL,
        sum(debt_value_usd)
    FROM debt GROUP BY region
    UNION ALL SELECT 'indicators', row_number() OVER (ORDER BY sum(debt_value_usd) DESC, series_code, series_name),
        series_name, measure_type, sum(debt_value_usd)
    FROM panel WHERE year = 2022 AND series_code IS NOT NULL GROUP BY series_code, series_name, measure_type
)
SELECT section, position, nullif(label, '') AS label, nullif(detail, '') AS detail, {money_text("amount")} AS value
FROM sections WHERE position <= 10 OR section = 'regions'
UNION ALL SELECT 'key_metrics', unnest(range(1, 8)),
    unnest(['Main reporting year', 'Processed rows', 'Countries', 'Indicators', 'Total external debt',
        'Highest-debt country', 'Lowest-debt country']),
    NULL,
    unnest(['2022', format('{{:,}}', count(*)), format('{{:,}}', count(DISTINCT country_code)),
        format('{{:,}}', count(DISTINCT series_code)),
        (SELECT {money_text("coalesce(sum(debt_value_usd), 0)")} FROM debt),
        (SELECT nullif(country_name, '') FROM debt ORDER BY debt_value_usd DESC, debt_id LIMIT 1),
        (SELECT nullif(country_name, '') FROM debt ORDER BY debt_value_usd, debt_id LIMIT 1)])
FROM panel
"""

RECONCILE_COUNTERPARTS = f"""
WITH amounts AS {_CREDITOR_AMOUNTS}
SELECT country_code, series_code, year, world.amount AS world_usd, count(*) AS creditor_count,
    sum(single.amount) AS creditors_usd, world.amount - sum(single.amount) AS difference_usd
FROM amounts world JOIN amounts single USING (country_code, series_code, year)
WHERE world.counterpart = 'WLD' AND single.counterpart <> 'WLD'
GROUP BY country_code, series_code, year, world.amount
"""

COUNTRY_IDENTITY_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT nullif({normalize_text("country_code")}, '') AS code, nullif({normalize_text("country_name")}, '') AS name
    FROM debt_wide WHERE code IS NOT NULL
),
links AS (SELECT DISTINCT a.code AS near, b.code AS far FROM pairs a JOIN pairs b USING (name)),
reach AS (
    SELECT code AS origin, code FROM pairs
    UNION SELECT origin, far FROM reach JOIN links ON near = code
)
SELECT origin AS country_code, min(code) AS group_code, count(DISTINCT code) AS code_count,
    count(DISTINCT name) AS name_count
FROM reach JOIN pairs USING (code) GROUP BY origin
"""
