"""DuckDB reference queries for the bookmark jobs."""

from equilake.sources.derived_sql import PRICE_DAY, filing_ranges

INGESTED_TICKERS = "SELECT DISTINCT ticker FROM company_filings"

FILING_BOOKMARKS = f"""
SELECT ticker, CAST(last_day AS VARCHAR) AS max_time, CAST(first_day AS VARCHAR) AS min_time
FROM ({filing_ranges("company_filings")})
"""

PRICES_IN_BOOKMARK_RANGE = f"""
SELECT ticker, year_month_day, adj_close
FROM stock_prices JOIN ({filing_ranges("company_filings")}) USING (ticker)
WHERE {PRICE_DAY} BETWEEN first_day AND last_day
"""

TICKERS_MISSING_PRICES = f"""
FROM ({filing_ranges("company_filings")}) WHERE ticker NOT IN (SELECT ticker FROM stock_prices)
"""
