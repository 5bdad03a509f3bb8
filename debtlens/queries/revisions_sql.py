"""DuckDB SQL equivalents of the revision queries.

For streaming queries, the SQL returns the output table after the entire feed has been processed.
"""

from debtlens.queries.common_sql import (
    AMOUNTS,
    TOTAL_DEBT_CODE_SQL,
    fill_unknown,
    decimal_billions,
)

_OBSERVATION = "country_code, indicator_code, year"
_REVISIONS = "(SELECT DISTINCT * FROM debt_revisions)"

STREAM_LATEST_VALUES = f"""
SELECT {_OBSERVATION}, revision_id, debt_value_usd, debt_value_usd IS NULL AS is_withdrawn,
    count(*) OVER (PARTITION BY {_OBSERVATION}) AS revision_count
FROM {_REVISIONS} QUALIFY row_number() OVER (PARTITION BY {_OBSERVATION} ORDER BY revised_at DESC, revision_id DESC) = 1
"""

UPSERT_REVISIONS = f"""
WITH winners AS (
    SELECT * FROM ({STREAM_LATEST_VALUES}) SEMI JOIN countries USING (country_code)
    SEMI JOIN indicators USING (indicator_code)
),
held AS (SELECT {_OBSERVATION}, min(debt_id) AS held_id FROM debt_data GROUP BY ALL)
SELECT *, CAST(NULL AS BIGINT) AS revision_id FROM debt_data ANTI JOIN winners USING ({_OBSERVATION})
UNION ALL
SELECT coalesce(held_id, (SELECT coalesce(max(debt_id), 0) FROM debt_data)
        + row_number() OVER (PARTITION BY held_id ORDER BY {_OBSERVATION})),
    {_OBSERVATION}, debt_value_usd, {decimal_billions("debt_value_usd")}, revision_id
FROM winners LEFT JOIN held USING ({_OBSERVATION}) WHERE NOT is_withdrawn
"""

REVISION_HISTORY = f"""
SELECT revision_id, {_OBSERVATION}, row_number() OVER versions AS version, debt_value_usd,
    debt_value_usd - lag(debt_value_usd) OVER versions AS change_usd,
    timezone('UTC', revised_at) AS valid_from, timezone('UTC', lead(revised_at) OVER versions) AS valid_to
FROM {_REVISIONS} WINDOW versions AS (PARTITION BY {_OBSERVATION} ORDER BY revised_at, revision_id)
"""

DEBT_VINTAGES = f"""
WITH arrivals AS (
    SELECT *, last_day(CAST(timezone('UTC', received_at) AS DATE)) AS arrived_by
    FROM debt_revisions SEMI JOIN countries USING (country_code) WHERE indicator_code = {TOTAL_DEBT_CODE_SQL}
),
stored AS (SELECT * FROM {AMOUNTS} SEMI JOIN countries USING (country_code) WHERE indicator_code = {TOTAL_DEBT_CODE_SQL}),
states AS (
    SELECT year, known_at, country_code,
        first(coalesce(debt_value_usd, 0) ORDER BY revised_at DESC, revision_id DESC) AS now_usd,
        coalesce(first(coalesce(debt_value_usd, 0) ORDER BY revised_at DESC, revision_id DESC)
            FILTER (arrived_by IS DISTINCT FROM known_at), 0) AS before_usd
    FROM (SELECT DISTINCT year, arrived_by AS known_at FROM arrivals)
    JOIN (SELECT * FROM arrivals UNION ALL BY NAME SELECT * FROM stored) USING (year)
    WHERE arrived_by IS NULL OR arrived_by <= known_at GROUP BY ALL
)
SELECT year, known_at, count(*) FILTER (now_usd <> before_usd) AS changed_countries,
    sum(now_usd - before_usd) AS change_usd, sum(now_usd) AS debt_value_usd
FROM states GROUP BY ALL
"""

REVISIONS_IN_THOUSANDS = f"""
SELECT revision_id, country_code, indicator_code, sent.year, sent.debt_value_usd,
    stored.year AS stored_year, stored.debt_value_usd AS stored_usd
FROM {_REVISIONS} sent JOIN {AMOUNTS} stored USING (country_code, indicator_code)
WHERE stored_usd <> 0
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY abs(stored_year - sent.year), stored_year) = 1
    AND abs(stored_usd) BETWEEN 300 * abs(sent.debt_value_usd) AND 3000 * abs(sent.debt_value_usd)
"""

STREAM_REGION_TOTALS = f"""
WITH latest AS ({STREAM_LATEST_VALUES}),
amounts AS (
    SELECT {_OBSERVATION}, debt_value_usd, true AS revised FROM latest WHERE NOT is_withdrawn
    UNION ALL SELECT *, false FROM {AMOUNTS} ANTI JOIN latest USING ({_OBSERVATION})
)
SELECT year, {fill_unknown("region")} AS region, sum(debt_value_usd) AS debt_value_usd, count(*) AS country_count,
    count(*) FILTER (revised) AS revised_count
FROM amounts JOIN countries USING (country_code) WHERE indicator_code = {TOTAL_DEBT_CODE_SQL} GROUP BY 1, 2
"""

STREAM_REVISION_ACTIVITY = f"""
SELECT CAST(timezone('UTC', revised_at) AS DATE) AS revision_date, indicator_code, count(*) AS revision_count,
    count(*) - count(debt_value_usd) AS withdrawal_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS late_count
FROM {_REVISIONS} GROUP BY ALL
"""
