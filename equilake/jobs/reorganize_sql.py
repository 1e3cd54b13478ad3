"""DuckDB SQL reference queries for the output of the reorganization jobs."""

from equilake.sources.derived_sql import FILING_COLUMNS, latest_updates

APPLY_TICKER_RENAMES = f"""
WITH pairs AS (
    SELECT s.ticker AS old_ticker, u.ticker AS new_ticker,
           count(DISTINCT accession_number) AS linking_filings
    FROM ({latest_updates("filing_updates", "accession_number")}) u
    JOIN company_filings s USING (accession_number)
    WHERE u.ticker NOT IN (
        SELECT ticker FROM company_filings UNION SELECT ticker FROM company_facts
        UNION SELECT ticker FROM stock_prices
    )
    GROUP BY ALL
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY old_ticker) = 1
              AND count(*) OVER (PARTITION BY new_ticker) = 1 AS applied
    FROM pairs
)
SELECT *,
       (SELECT count(*) FROM company_facts WHERE ticker = old_ticker AND applied) AS facts_moved,
       (SELECT count(*) FROM company_filings WHERE ticker = old_ticker AND applied)
           AS filings_moved,
       (SELECT count(*) FROM stock_prices WHERE ticker = old_ticker AND applied) AS prices_moved
FROM judged
"""

PARTITION_TABLE_BY_KEY = f"SELECT {FILING_COLUMNS} FROM company_filings"
