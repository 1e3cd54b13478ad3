"""DuckDB reference SQL for the streaming tables' contents after all input is processed."""

from equilake.analytics.periods_sql import PERIOD, valid_facts
from equilake.jobs.merge_sql import UPSERTED_FACTS, UPSERTED_FILINGS, UPSERTED_PRICES
from equilake.sources.derived_sql import STORED_PRICE, filing_ranges
from equilake.sources.responses_sql import LANDED_QUOTES

STREAM_PRICE_UPSERT = UPSERTED_PRICES

STREAM_FILING_UPSERT = UPSERTED_FILINGS

STREAM_FACT_UPSERT = UPSERTED_FACTS

STREAM_CHART_INGEST = f"""
WITH {LANDED_QUOTES}
SELECT {STORED_PRICE}, response_id
FROM (
    FROM landed_quotes WHERE adj_close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, quote_day ORDER BY response_id DESC, place DESC
    ) = 1
)
"""

STREAM_FILING_BOOKMARKS = f"""
SELECT ticker, CAST(n.first_day AS VARCHAR) AS min_time, CAST(n.last_day AS VARCHAR) AS max_time,
       (n.first_day IS DISTINCT FROM o.first_day) OR (n.last_day IS DISTINCT FROM o.last_day)
           AS widened
FROM ({filing_ranges("(FROM company_filings UNION ALL BY NAME FROM filing_updates)")}) n
LEFT JOIN ({filing_ranges("company_filings")}) o USING (ticker)
"""

STREAM_LATEST_FACTS = f"""
SELECT {PERIOD}, val, accession_number, filed, update_id,
       count(DISTINCT update_id) OVER reports AS update_count
FROM ({valid_facts("fact_updates")}) WINDOW reports AS (PARTITION BY {PERIOD})
QUALIFY row_number() OVER (reports ORDER BY filed DESC, update_id DESC) = 1
"""
