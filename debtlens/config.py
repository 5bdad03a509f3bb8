"""Default codes, years and labels for the jobs."""

# Series code for a country's total external debt. Other series overlap with it and with each other,
# so always use this series alone for a country's debt; summing across series would double count.
TOTAL_DEBT_CODE = "DT.DOD.DECT.CD"

# Counterpart code for the aggregate of all creditors.
ALL_CREDITORS_CODE = "WLD"

START_YEAR = 2010
END_YEAR = 2022
REPORTING_YEAR = 2022

# Lower bounds, in USD, of the high and medium debt categories.
HIGH_DEBT_USD = 100_000_000_000
MEDIUM_DEBT_USD = 10_000_000_000

# Labels for "not filtered" and for a missing attribute.
ALL = "All"
UNKNOWN = "Unknown"

# View name template for the top k countries by debt in a given year.
TOP_COUNTRIES_VIEW = "v_top_{k}_countries_external_debt_{year}"
