"""DuckDB reference queries for the expected output of the exploration jobs."""

from equilake.jobs.explore import EXAMPLE_TICKER, SECTOR_OVERVIEW
from equilake.sources.derived_sql import FILE_URL, STORED_FACT
from equilake.sources.reference_lists_sql import JSON_DIRECTORY

FACTS_PRICES_FILINGS = f"""
SELECT ticker, fin_type, val, adj_close, {FILE_URL} AS file_url, year_month_day
FROM (SELECT {STORED_FACT} FROM company_facts)
JOIN stock_prices USING (ticker, year_month_day)
JOIN company_filings USING (ticker, accession_number)
"""

FACTS_PRICES_FILINGS_ONE_TICKER = (
    f"{FACTS_PRICES_FILINGS} WHERE ticker = '{EXAMPLE_TICKER}'"
)

TICKER_FACTS_SCAN = (
    f"SELECT {STORED_FACT} FROM company_facts WHERE ticker = '{EXAMPLE_TICKER}'"
)

ADHOC_SQL_OVER_TABLES = f"""
WITH {JSON_DIRECTORY}, ticker_directory AS (FROM json_directory)
SELECT sector, CAST(COLUMNS(* EXCLUDE (sector)) AS BIGINT) FROM ({SECTOR_OVERVIEW})
"""
