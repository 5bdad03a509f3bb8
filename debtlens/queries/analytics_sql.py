"""The standard analytics queries in DuckDB SQL."""

from debtlens.queries.common_sql import (
    DEBT,
    DEBT_2022,
    JOINED_STAR,
    TOTAL_DEBT_CODE_SQL,
    debt_category,
)

_JOINED_2022 = f"(SELECT * FROM {JOINED_STAR} WHERE year = 2022)"
_ALL_DEBT_2022 = f"(SELECT * FROM debt_data WHERE year = 2022 AND indicator_code = {TOTAL_DEBT_CODE_SQL})"
_COUNTRY_AND_DEBT = "country_name, debt_value_usd AS total_external_debt_usd"
_MEAN = "CAST(sum(debt_value_usd) AS DOUBLE) / count(*)"

DISTINCT_COUNTRY_NAMES = "SELECT country_name FROM countries GROUP BY ALL ORDER BY ALL"

DISTINCT_INDICATOR_NAMES = (
    "SELECT indicator_name FROM indicators GROUP BY ALL ORDER BY ALL"
)

STAR_ROW_COUNTS = """
SELECT (SELECT count(*) FROM countries) AS total_countries, (SELECT count(*) FROM indicators) AS total_indicators,
    (SELECT count(*) FROM debt_data) AS total_records
"""

FIRST_RECORDS = f"""
SELECT debt_id, country_name, country_code, indicator_name, indicator_code, year, debt_value_usd
FROM {JOINED_STAR} ORDER BY debt_id LIMIT 10
"""

GLOBAL_TOTAL = f"""
SELECT year, sum(debt_value_usd) AS total_global_external_debt_usd,
    sum(value_billions_usd) AS total_global_external_debt_billions_usd
FROM {_ALL_DEBT_2022} GROUP BY year
"""

RECORDS_PER_COUNTRY = """
SELECT country_name, count(*) AS record_count FROM debt_data JOIN countries USING (country_code)
GROUP BY ALL ORDER BY 2 DESC, 1
"""

RECORDS_ABOVE_THRESHOLD = f"""
SELECT country_name, indicator_name, year, debt_value_usd FROM {_JOINED_2022}
WHERE debt_value_usd > 1000000000 ORDER BY 4 DESC
"""

VALUE_STATISTICS = f"""
SELECT min(debt_value_usd) AS minimum_debt_usd, max(debt_value_usd) AS maximum_debt_usd, {_MEAN} AS average_debt_usd
FROM debt_data WHERE year = 2022
"""

TOTAL_PER_COUNTRY = f"""
SELECT country_name, year, sum(debt_value_usd) AS total_external_debt_usd FROM {DEBT_2022} GROUP BY ALL ORDER BY 3 DESC
"""

HIGHEST_COUNTRIES = (
    f"SELECT {_COUNTRY_AND_DEBT} FROM {DEBT_2022} ORDER BY 2 DESC, debt_id LIMIT 10"
)

LOWEST_COUNTRY = (
    f"SELECT {_COUNTRY_AND_DEBT} FROM {DEBT_2022} ORDER BY 2, debt_id LIMIT 1"
)

AVERAGE_PER_COUNTRY = f"""
SELECT country_name, {_MEAN} AS average_external_debt_usd FROM {DEBT} GROUP BY 1 ORDER BY 2 DESC
"""

TOTAL_PER_INDICATOR = """
SELECT indicator_name, measure_type, sum(debt_value_usd) AS total_value_usd
FROM debt_data JOIN indicators USING (indicator_code) WHERE year = 2022
GROUP BY ALL ORDER BY 3 DESC, 1, 2 NULLS LAST
"""

HIGHEST_INDICATOR = f"{TOTAL_PER_INDICATOR} LIMIT 1"

TOP_INDICATORS = f"{TOTAL_PER_INDICATOR} LIMIT 5"

TOTAL_PER_COUNTRY_INDICATOR = f"""
SELECT country_name, indicator_name, sum(debt_value_usd) AS total_value_usd FROM {_JOINED_2022}
GROUP BY ALL ORDER BY 1, 3 DESC
"""

INDICATORS_PER_COUNTRY = """
SELECT country_name, count(DISTINCT indicator_code) AS indicator_count
FROM debt_data JOIN countries USING (country_code) WHERE year = 2022 GROUP BY ALL ORDER BY 2 DESC, 1
"""

COUNTRIES_ABOVE_AVERAGE = f"""
SELECT {_COUNTRY_AND_DEBT}, CAST(total AS DOUBLE) / n AS average_country_debt_usd
FROM (SELECT *, sum(debt_value_usd) OVER () AS total, count(*) OVER () AS n FROM {_ALL_DEBT_2022})
JOIN countries USING (country_code) WHERE debt_value_usd * n > total ORDER BY 2 DESC
"""

RANK_COUNTRIES = f"""
SELECT {_COUNTRY_AND_DEBT}, rank() OVER (ORDER BY debt_value_usd DESC) AS debt_rank FROM {DEBT_2022} ORDER BY 3
"""

# DuckDB decimal division is inexact, so compute shares with integer arithmetic in units of $0.0001.
_SHARES = f"""
SELECT {_COUNTRY_AND_DEBT},
    CAST(sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0))
        AS DECIMAL(24, 0)) * 0.0001 AS percentage_contribution
FROM (SELECT *, sum(part) OVER () AS whole
      FROM (SELECT *, CAST(debt_value_usd * 10000 AS HUGEINT) AS part FROM {_ALL_DEBT_2022}))
JOIN countries USING (country_code)
"""

COUNTRY_SHARES = f"{_SHARES} ORDER BY 3 DESC"

MAJOR_CONTRIBUTORS = (
    f"{_SHARES} WHERE 20 * part * sign(whole) > abs(whole) ORDER BY 3 DESC"
)

TOP_COUNTRIES_PER_INDICATOR = f"""
SELECT indicator_name, country_name, debt_value_usd,
    rank() OVER (PARTITION BY indicator_code ORDER BY debt_value_usd DESC) AS indicator_rank
FROM {_JOINED_2022} QUALIFY indicator_rank <= 3 ORDER BY 1, 4
"""

RANGE_PER_COUNTRY = f"""
SELECT country_name, high AS maximum_external_debt_usd, low AS minimum_external_debt_usd, high - low AS debt_range_usd
FROM (SELECT country_name, max(debt_value_usd) AS high, min(debt_value_usd) AS low FROM {DEBT} GROUP BY ALL)
ORDER BY 4 DESC
"""

TOP_COUNTRIES_VIEW = f"""
SELECT country_name, region, debt_value_usd AS total_external_debt_usd,
    value_billions_usd AS total_external_debt_billions_usd
FROM {DEBT_2022} ORDER BY 3 DESC, debt_id LIMIT 10
"""

DEBT_CATEGORIES = f"""
SELECT {_COUNTRY_AND_DEBT}, {debt_category("debt_value_usd")} AS debt_category FROM {DEBT_2022} ORDER BY 2 DESC
"""

CUMULATIVE_PER_COUNTRY = f"""
SELECT country_name, year, debt_value_usd,
    sum(debt_value_usd) OVER (PARTITION BY country_code ORDER BY year, debt_id) AS cumulative_external_debt_usd
FROM {DEBT} ORDER BY 1, 2
"""

INDICATORS_ABOVE_AVERAGE = """
SELECT indicator_name, CAST(own AS DOUBLE) / own_n AS indicator_average_usd,
    CAST(total AS DOUBLE) / n AS overall_average_usd
FROM (
    SELECT indicator_code, sum(debt_value_usd) AS own, count(*) AS own_n,
        sum(sum(debt_value_usd)) OVER () AS total, CAST(sum(count(*)) OVER () AS BIGINT) AS n
    FROM debt_data WHERE year = 2022 GROUP BY indicator_code
)
JOIN indicators USING (indicator_code) WHERE own * n > total * own_n ORDER BY 2 DESC
"""

DOMINANT_INDICATOR = f"""
SELECT country_name, first(indicator_name ORDER BY debt_value_usd DESC, indicator_code) AS dominant_indicator,
    max(debt_value_usd) AS dominant_indicator_value_usd
FROM {_JOINED_2022} GROUP BY country_code, country_name ORDER BY 3 DESC
"""
