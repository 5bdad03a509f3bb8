"""DuckDB SQL equivalents of the research queries that have exact results."""

from debtlens.queries.common_sql import (
    AMOUNTS,
    DEBT,
    JOINED_STAR,
    TOTAL_DEBT_CODE_SQL,
    debt_category,
    fill_unknown,
    percent,
)

YEARLY_CHANGE = f"""
SELECT *, debt_value_usd - previous_usd AS change_usd,
    {percent("debt_value_usd - previous_usd", "previous_usd")} AS change_pct
FROM {AMOUNTS}
LEFT JOIN (SELECT country_code, indicator_code, year + 1 AS year, debt_value_usd AS previous_usd FROM {AMOUNTS})
USING (country_code, indicator_code, year)
"""

RANK_HISTORY = f"""
WITH ranked AS (
    SELECT country_code, year, debt_value_usd AS total_external_debt_usd,
        rank() OVER (PARTITION BY year ORDER BY debt_value_usd DESC) AS debt_rank,
        {percent("debt_value_usd", "sum(debt_value_usd) OVER (PARTITION BY year)")} AS share_pct,
        {debt_category("debt_value_usd")} AS debt_category
    FROM {AMOUNTS} WHERE indicator_code = {TOTAL_DEBT_CODE_SQL}
)
SELECT later.*, earlier.debt_rank - later.debt_rank AS rank_gain
FROM ranked later
LEFT JOIN ranked earlier ON earlier.country_code = later.country_code AND earlier.year = later.year - 1
"""

DEBT_GROWTH_SOURCES = f"""
WITH amounts AS (
    SELECT country_code, {fill_unknown("region")} AS region, CAST(year AS INTEGER) AS year, sum(debt_value_usd) AS amount
    FROM {DEBT} GROUP BY ALL
),
years AS (SELECT DISTINCT year FROM debt_data WHERE indicator_code = {TOTAL_DEBT_CODE_SQL})
SELECT year, region, coalesce(sum(earlier), 0) AS previous_usd,
    coalesce(sum(amount - earlier), 0) AS continuing_change_usd,
    coalesce(sum(amount) FILTER (earlier IS NULL), 0) AS entering_usd,
    coalesce(sum(earlier) FILTER (amount IS NULL), 0) AS leaving_usd, coalesce(sum(amount), 0) AS debt_value_usd
FROM amounts
FULL JOIN (SELECT country_code, region, year + 1 AS year, amount AS earlier FROM amounts)
USING (country_code, region, year)
WHERE year > (SELECT min(year) FROM years) AND year <= (SELECT max(year) FROM years) GROUP BY ALL
"""

INDICATOR_SHARE_OF_TOTAL = f"""
SELECT *, {percent("debt_value_usd", "total_external_debt_usd")} AS share_pct
FROM {AMOUNTS}
LEFT JOIN (
    SELECT country_code, year, debt_value_usd AS total_external_debt_usd FROM {AMOUNTS} WHERE indicator_code = {TOTAL_DEBT_CODE_SQL}
) USING (country_code, year)
WHERE indicator_code <> {TOTAL_DEBT_CODE_SQL}
"""

SERIES_COVERAGE = f"""
SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year, count(*) AS years_present,
    CAST(sum(gap) AS INTEGER) AS years_missing, max(gap) AS longest_gap
FROM (
    SELECT *, coalesce(year - 1 - lag(year) OVER (PARTITION BY country_code, indicator_code ORDER BY year), 0) AS gap
    FROM {AMOUNTS}
)
GROUP BY ALL
"""

PIVOT_YEARS_WIDE = f"""
SELECT country_code, country_name, indicator_code, indicator_name,
    {", ".join(f"sum(debt_value_usd) FILTER (year = {year}) AS y{year}" for year in range(2010, 2023))}
FROM {JOINED_STAR} WHERE year BETWEEN 2010 AND 2022 GROUP BY ALL
"""

CONCENTRATION_BY_INDICATOR = f"""
SELECT indicator_code, year, n AS country_count, total AS total_usd,
    {percent("sum(amount) FILTER (i > n - 10)", "total")} AS top_share_pct,
    sum(pow(CAST(amount AS DOUBLE) / CAST(total AS DOUBLE), 2)) AS herfindahl,
    CAST(sum((2 * i - n - 1) * amount) AS DOUBLE) / CAST(total AS DOUBLE) / n AS gini
FROM (
    SELECT indicator_code, year, debt_value_usd AS amount, row_number() OVER (same ORDER BY debt_value_usd) AS i,
        count(*) OVER same AS n, sum(debt_value_usd) OVER same AS total
    FROM {AMOUNTS} WHERE debt_value_usd > 0 WINDOW same AS (PARTITION BY indicator_code, year)
)
GROUP BY indicator_code, year, n, total
"""

REGION_INCOME_ROLLUP = " UNION ALL ".join(
    f"""SELECT year, '{level}' AS level, {region_expr} AS region, {income_expr} AS income_group,
        sum(debt_value_usd) AS debt_value_usd, count(DISTINCT country_code) AS country_count
        FROM {DEBT} GROUP BY 1, 2, 3, 4"""
    for level, region_expr, income_expr in (
        ("region_income", fill_unknown("region"), fill_unknown("income_group")),
        ("region", fill_unknown("region"), "'All'"),
        ("income", "'All'", fill_unknown("income_group")),
        ("total", "'All'", "'All'"),
    )
)

INDICATOR_CORRELATIONS = f"""
SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS pair_count,
    CASE WHEN min(a.debt_value_usd) < max(a.debt_value_usd) AND min(b.debt_value_usd) < max(b.debt_value_usd)
        THEN corr(a.debt_value_usd, b.debt_value_usd) END AS correlation
FROM {AMOUNTS} a JOIN {AMOUNTS} b USING (country_code, year)
WHERE a.indicator_code < b.indicator_code GROUP BY 1, 2 HAVING count(*) >= 3
"""

FILL_SERIES_GAPS = f"""
WITH pairs AS (
    SELECT *, CAST(debt_value_usd * 10000 AS HUGEINT) AS units, coalesce(lead(year) OVER years - year, 1) AS gap,
        CAST(lead(debt_value_usd, 1, 0) OVER years * 10000 AS HUGEINT) AS next_units
    FROM {AMOUNTS} WINDOW years AS (PARTITION BY country_code, indicator_code ORDER BY year)
),
steps AS (
    SELECT *, units * (gap - step) + next_units * step AS weighted
    FROM (SELECT *, unnest(range(gap)) AS step FROM pairs)
)
SELECT country_code, indicator_code, year + step AS year,
    CAST(sign(weighted) * ((2 * abs(weighted) + gap) // (2 * gap)) AS DECIMAL(34, 0)) * 0.0001 AS debt_value_usd,
    step > 0 AS is_filled
FROM steps
"""
