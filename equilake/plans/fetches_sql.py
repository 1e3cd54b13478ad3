"""DuckDB reference queries for the fetch planning jobs."""

from equilake.sources.derived_sql import FILING_DAY, filing_ranges, padded_cik
from equilake.sources.reference_lists_sql import CSV_DIRECTORY, JSON_DIRECTORY

LOAD_PLAN_BATCHES = f"""
SELECT symbol, {padded_cik("cik")} AS cik_padded,
       (row_number() OVER (ORDER BY symbol) - 1) // 16 + 1 AS batch_no
FROM constituents
WHERE symbol IN (SELECT ticker FROM load_requests)
  AND symbol NOT IN (SELECT ticker FROM company_filings)
"""


def _price_plan(filings: str, requests: str) -> str:
    return f"""
WITH ranges AS (SELECT * FROM ({filing_ranges(filings)}) WHERE first_day IS NOT NULL),
periods AS (
    SELECT ticker, 'bookmark' AS basis, epoch(first_day) AS since, epoch(last_day) AS until
    FROM ranges
    UNION ALL
    SELECT ticker, 'lookback', floor(epoch(max(requested_at) - INTERVAL (24 * 366) DAY)),
           floor(epoch(max(requested_at)))
    FROM {requests} ANTI JOIN ranges USING (ticker)
    WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT ticker, basis, CAST(since AS BIGINT) AS period_from, CAST(until AS BIGINT) AS period_to,
       (row_number() OVER (ORDER BY ticker) - 1) // 6 + 1 AS batch_no
FROM periods ANTI JOIN stock_prices USING (ticker)
"""


PRICE_FETCH_PLAN = _price_plan("company_filings", "load_requests")

FETCH_REQUESTS = f"""
WITH {JSON_DIRECTORY},
filed AS (FROM company_filings WHERE ticker <> ''),
wanted AS (
    FROM load_requests WHERE ticker <> '' AND ticker IN (
        SELECT symbol FROM constituents
        UNION SELECT ticker FROM json_directory WHERE cik_str IS NOT NULL
    )
),
unloaded AS (SELECT ticker FROM wanted EXCEPT SELECT ticker FROM filed),
needs (feed, ticker) AS (
    SELECT unnest(['facts', 'submissions']), ticker FROM unloaded
    UNION SELECT 'facts', ticker FROM filed ANTI JOIN company_facts USING (ticker)
),
numbered AS (
    SELECT *, coalesce(
        (SELECT cik FROM constituents WHERE symbol = n.ticker),
        (SELECT cik_str FROM json_directory WHERE ticker = n.ticker AND cik_str IS NOT NULL
         ORDER BY file_id, place LIMIT 1),
        (SELECT cik FROM filed WHERE ticker = n.ticker
         ORDER BY {FILING_DAY} DESC NULLS LAST, cik DESC LIMIT 1)
    ) AS cik
    FROM needs n
)
SELECT feed, ticker,
       (row_number() OVER (PARTITION BY feed ORDER BY ticker) - 1) // 16 + 1 AS batch_no,
       'https://data.sec.gov/' || if(feed = 'facts', 'api/xbrl/companyfacts', feed)
       || '/CIK' || {padded_cik("cik")} || '.json' AS url
FROM numbered
UNION ALL
SELECT 'index_html', NULL, NULL, 'https://en.wikipedia.org/wiki/List_of_S%26P_500_companies'
WHERE NOT EXISTS (FROM constituents)
UNION ALL
SELECT 'tickers_json', NULL, NULL, 'https://www.sec.gov/files/company_tickers.json'
WHERE NOT EXISTS (FROM json_directory)
UNION ALL
SELECT 'chart', ticker, batch_no,
       'https://query2.finance.yahoo.com/v8/finance/chart/'
       || replace(url_encode(ticker), '%2A', '*')
       || '?period1=' || period_from || '&period2=' || period_to || '&interval=1d'
FROM ({_price_plan("filed", "wanted")})
"""

CIK_LOOKUP_FROM_CSV = f"""
WITH {CSV_DIRECTORY}
SELECT ticker, cik_str AS cik, {padded_cik("cik_str")} AS cik_padded,
       'CIK' || cik_padded AS cik_prefixed, title
FROM (SELECT DISTINCT ticker FROM load_requests WHERE ticker IS NOT NULL)
LEFT JOIN (SELECT * FROM csv_directory WHERE ticker <> '') USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_id, place) = 1
"""
