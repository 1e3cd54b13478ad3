"""DuckDB reference queries for the fundamentals jobs."""

from equilake.analytics.periods_sql import FACTS, LATEST_FIRST, PERIOD, SPANS_YEAR

LATEST_FACT_VALUES = f"""
WITH {FACTS}
SELECT {PERIOD}, val, accession_number, filed, min(filed) OVER reports AS first_filed,
       count(DISTINCT accession_number) OVER reports AS report_count
FROM dated WINDOW reports AS (PARTITION BY {PERIOD})
QUALIFY row_number() OVER (PARTITION BY {PERIOD} ORDER BY {LATEST_FIRST}) = 1
"""

FACT_RESTATEMENTS = f"""
WITH {FACTS},
reports AS (
    SELECT {PERIOD}, accession_number, min(filed) AS filed, max(val) AS val FROM dated GROUP BY ALL
),
chained AS (
    SELECT *, lag(accession_number) OVER history AS previous_accession,
           lag(val) OVER history AS previous_val
    FROM reports WINDOW history AS (PARTITION BY {PERIOD} ORDER BY filed, accession_number)
)
SELECT *, (val - previous_val) / nullif(abs(previous_val), 0) AS relative_change
FROM chained WHERE val <> previous_val
"""

ANNUAL_STATEMENTS = f"""
WITH {FACTS}
SELECT * EXCLUDE (shares_outstanding),
       CASE WHEN revenues > 0 THEN net_income / revenues END AS net_margin,
       CASE WHEN equity > 0 THEN net_income / equity END AS return_on_equity,
       CASE WHEN assets > 0 THEN liabilities / assets END AS leverage
FROM wide WHERE coalesce(revenues, net_income, earnings_per_share, operating_cash_flow) IS NOT NULL
"""

DISCRETE_QUARTERS = f"""
WITH {FACTS},
spans AS (FROM periods WHERE start_date <= end_date),
candidates AS (
    SELECT ticker, fin_type, end_date AS quarter_end, start_date AS quarter_start, val,
           false AS is_derived, start_date
    FROM spans WHERE end_date - start_date BETWEEN 80 AND 100
    UNION ALL
    SELECT ticker, fin_type, b.end_date, a.end_date + 1, b.val - a.val, true, start_date
    FROM spans a JOIN spans b USING (ticker, fin_type, start_date)
    WHERE b.end_date - a.end_date BETWEEN 80 AND 100
)
SELECT * EXCLUDE (start_date) FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY ticker, fin_type, quarter_end
    ORDER BY is_derived, quarter_start DESC, start_date DESC
) = 1
"""

TRAILING_TWELVE_MONTHS = f"""
WITH {FACTS},
flows AS (FROM periods WHERE fin_type IN ('Revenues', 'NetIncome', 'OperatingCashFlow')),
full_years AS (FROM flows WHERE {SPANS_YEAR}),
candidates AS (
    SELECT ticker, fin_type, end_date, val AS ttm_val, true AS is_full_year FROM full_years
    UNION ALL
    SELECT ticker, fin_type, p.end_date, y.val + p.val - q.val, false
    FROM flows p JOIN full_years y USING (ticker, fin_type) JOIN flows q USING (ticker, fin_type)
    WHERE p.end_date - p.start_date BETWEEN 80 AND 290 AND y.end_date = p.start_date - 1
      AND q.start_date = y.start_date AND p.end_date - q.end_date BETWEEN 350 AND 380
)
FROM candidates QUALIFY row_number() OVER (
    PARTITION BY ticker, fin_type, end_date ORDER BY is_full_year DESC, ttm_val DESC
) = 1
"""

FACT_GROWTH_YEAR_ON_YEAR = f"""
WITH {FACTS}
SELECT ticker, fin_type, p.start_date, p.end_date, p.val, q.end_date AS prior_end_date,
       q.val AS prior_val, (p.val - q.val) / nullif(abs(q.val), 0) AS growth
FROM periods p JOIN periods q USING (ticker, fin_type)
WHERE p.end_date - q.end_date BETWEEN 350 AND 380
  AND (p.start_date IS NULL AND q.start_date IS NULL
       OR abs((p.end_date - p.start_date) - (q.end_date - q.start_date)) <= 10)
QUALIFY row_number() OVER (
    PARTITION BY ticker, fin_type, p.start_date, p.end_date
    ORDER BY q.end_date DESC, q.start_date DESC
) = 1
"""
