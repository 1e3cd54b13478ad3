"""DuckDB reference queries for the fact quality checks."""

from equilake.sources.derived_sql import real_date

BALANCE_SHEET_BREAKS = f"""
SELECT *, assets - (liabilities + equity) AS gap
FROM (
    SELECT ticker, accession_number, end_date,
           max(val) FILTER (fin_type = 'Assets') AS assets,
           max(val) FILTER (fin_type = 'Liabilities') AS liabilities,
           max(val) FILTER (fin_type = 'Equity') AS equity
    FROM company_facts
    WHERE start_date IS NULL AND isfinite(val) AND {real_date("end_date")} IS NOT NULL
    GROUP BY ALL
)
WHERE abs(gap) > abs(assets) / 1000
"""

FACT_SCALE_OUTLIERS = """
SELECT *, median(abs(val)) OVER series AS typical_val, abs(val) / typical_val AS ratio
FROM (
    SELECT DISTINCT ticker, fin_type, accession_number, start_date, end_date, val
    FROM company_facts WHERE isfinite(val) AND val <> 0
)
WINDOW series AS (PARTITION BY ticker, fin_type)
QUALIFY count(*) OVER series >= 8 AND ratio >= 100
"""
