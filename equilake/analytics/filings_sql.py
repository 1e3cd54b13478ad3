"""DuckDB reference queries for the filing analytics jobs."""

from equilake.analytics.closes_sql import CLOSES
from equilake.sources.derived_sql import real_date

_FILINGS_CTE = f"""
filings AS (
    SELECT ticker, accession_number, form, item_codes, coalesce(sector, 'Unknown') AS sector,
           {real_date("filing_date")} AS filing_date, {real_date("report_date")} AS report_date
    FROM company_filings LEFT JOIN constituents ON symbol = ticker
)"""

FILING_DELAYS = f"""
WITH {_FILINGS_CTE}
SELECT sector, form, CAST(year(report_date) AS INTEGER) AS report_year, count(*) AS filing_count,
       avg(delay) AS mean_delay, median(delay) AS median_delay,
       CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (delay > if(form = '10-K', 60, 40)) AS late_count
FROM (SELECT DISTINCT * EXCLUDE (item_codes), filing_date - report_date AS delay FROM filings)
WHERE form IN ('10-K', '10-Q') AND delay >= 0 GROUP BY ALL
"""

AMENDMENT_LINKS = f"""
WITH {_FILINGS_CTE},
kept AS (
    FROM filings WHERE form IS NOT NULL AND filing_date IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, accession_number ORDER BY filing_date DESC, report_date DESC, form DESC
    ) = 1
),
links AS (
    SELECT a.ticker, a.accession_number, a.form, o.accession_number AS original_accession,
           CAST(a.filing_date - o.filing_date AS INTEGER) AS days_after
    FROM kept a LEFT JOIN kept o
      ON o.ticker = a.ticker AND o.report_date = a.report_date AND o.form || '/A' = a.form
     AND o.filing_date <= a.filing_date
    WHERE a.form LIKE '%/A'
    QUALIFY row_number() OVER (
        PARTITION BY a.ticker, a.accession_number
        ORDER BY o.filing_date DESC, o.accession_number DESC
    ) = 1
),
reported AS (
    SELECT ticker, accession_number, to_json([fin_type, start_date, end_date]) AS fact,
           max(val) AS val
    FROM company_facts WHERE isfinite(val) GROUP BY ALL
)
SELECT *, CASE WHEN original_accession IS NOT NULL THEN (
    SELECT count(*) FROM reported a JOIN reported o USING (ticker, fact)
    WHERE a.ticker = links.ticker AND a.accession_number = links.accession_number
      AND o.accession_number = links.original_accession AND a.val <> o.val
) END AS changed_facts
FROM links
"""

EVENT_ITEM_COUNTS = f"""
WITH {_FILINGS_CTE}
SELECT strftime(filing_date, '%Y-%m') AS filing_month, sector, item_code,
       count(DISTINCT accession_number) AS filing_count, count(DISTINCT ticker) AS ticker_count
FROM (SELECT *, trim(unnest(string_split(item_codes, ',')), ' ') AS item_code FROM filings)
WHERE form = '8-K' AND filing_date IS NOT NULL AND item_code <> '' GROUP BY ALL
"""

FILING_EVENT_RETURNS = f"""
WITH {_FILINGS_CTE}, {CLOSES}
SELECT ticker, accession_number, filing_date,
       count(*) FILTER (trade_date >= filing_date) AS return_count,
       sum(daily_return - market_return) FILTER (trade_date >= filing_date) AS abnormal_return,
       sum(daily_return - market_return) FILTER (trade_date < filing_date) AS runup_abnormal_return
FROM (
    SELECT DISTINCT ticker, accession_number, filing_date FROM filings
    WHERE form IN ('10-K', '10-Q')
)
JOIN plausible_returns USING (ticker)
WHERE abs(trade_date - filing_date) <= 7 GROUP BY ALL HAVING return_count > 0
"""
