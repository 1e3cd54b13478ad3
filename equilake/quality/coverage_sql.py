"""DuckDB reference queries for the completeness checks."""

from equilake.sources.derived_sql import FILING_DAY, PRICE_DAY, STORED_FACT
from equilake.sources.reference_lists_sql import LISTED_MEMBERS

LOAD_COVERAGE = f"""
WITH sightings (ticker, seen_in, seen_on) AS (
    SELECT symbol, 'members', NULL FROM constituents
    UNION ALL SELECT ticker, 'facts', NULL FROM company_facts
    UNION ALL SELECT ticker, 'filings', {FILING_DAY} FROM company_filings
    UNION ALL SELECT ticker, 'prices', {PRICE_DAY} FROM stock_prices
)
SELECT ticker, bool_or(seen_in = 'members') AS is_member,
       count(*) FILTER (seen_in = 'facts') AS fact_rows,
       count(*) FILTER (seen_in = 'filings') AS filing_rows,
       count(*) FILTER (seen_in = 'prices') AS price_rows,
       max(seen_on) FILTER (seen_in = 'filings') AS last_filing_day,
       max(seen_on) FILTER (seen_in = 'prices') AS last_price_day,
       CASE count(DISTINCT seen_in) FILTER (seen_in <> 'members')
            WHEN 3 THEN 'complete' WHEN 0 THEN 'not_loaded' ELSE 'partial' END AS load_state
FROM sightings GROUP BY ticker
"""

FACTS_LOST_BY_JOIN = f"""
WITH checked AS (
    SELECT ticker, year_month_day IS NOT NULL AS has_day,
           EXISTS (
               FROM stock_prices p WHERE p.ticker = f.ticker AND p.year_month_day = f.year_month_day
           ) AS has_price,
           EXISTS (
               FROM company_filings d
               WHERE d.ticker = f.ticker AND d.accession_number = f.accession_number
           ) AS has_filing
    FROM (SELECT {STORED_FACT} FROM company_facts) f
)
SELECT ticker, count(*) AS fact_rows, count(*) FILTER (NOT has_day) AS no_day,
       count(*) FILTER (has_day AND NOT has_price) AS no_price,
       count(*) FILTER (NOT has_filing) AS no_filing,
       count(*) FILTER (has_price AND has_filing) AS joined
FROM checked GROUP BY ticker
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("security_name", "sector", "sub_industry", "headquarters_location")
)

CONSTITUENT_CHANGES = f"""
WITH {LISTED_MEMBERS},
n AS (
    FROM listed_members WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_id, place) = 1
)
SELECT coalesce(n.symbol, o.symbol) AS symbol,
       CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
       o.sector AS old_sector, n.sector AS new_sector
FROM n FULL JOIN constituents o ON o.symbol = n.symbol
WHERE changed_columns IS DISTINCT FROM ''
"""
