"""DuckDB reference query for the CIK reconciliation check."""

from equilake.sources.derived_sql import padded_cik
from equilake.sources.reference_lists_sql import JSON_DIRECTORY

CHECK_COMPANY_NUMBERS = f"""
WITH {JSON_DIRECTORY},
tickers AS (
    SELECT ticker FROM load_requests WHERE ticker IS NOT NULL
    UNION SELECT ticker FROM company_filings UNION SELECT symbol FROM constituents
),
found AS (
    SELECT ticker, cik_str, title, count(DISTINCT cik_str) OVER (PARTITION BY ticker) AS cik_count
    FROM tickers LEFT JOIN (FROM json_directory WHERE cik_str IS NOT NULL) USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_id, place) = 1
)
SELECT ticker, cik_str AS cik, {padded_cik("cik_str")} AS cik_padded, title, cik_count,
       cik_str = (SELECT m.cik FROM constituents m WHERE symbol = ticker) AS matches_index,
       (SELECT bool_or(f.cik = cik_str) FROM company_filings f WHERE f.ticker = found.ticker)
           AS matches_filings
FROM found
"""
