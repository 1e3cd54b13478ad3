"""DuckDB SQL reference queries for the output of the load jobs."""

from equilake.sources.derived_sql import (
    MONTH_WINDOW,
    STORED_FACT,
    STORED_FILING,
    STORED_PRICE,
    filing_ranges,
    padded_cik,
)
from equilake.sources.reference_lists_sql import JSON_DIRECTORY, LISTED_MEMBERS
from equilake.sources.responses_sql import LANDED_FACTS, LANDED_FILINGS, LANDED_QUOTES

_LOADABLE_TICKERS_CTE = """
loadable AS (
    SELECT ticker FROM facts_screened WHERE usable
    INTERSECT SELECT ticker FROM submissions_screened WHERE usable
)"""
_ALL_FILINGS = """(
    SELECT ticker, report_date, filing_date FROM company_filings
    UNION ALL SELECT ticker, report_date, filing_date FROM added_filings
)"""


def _quotes_in_range_cte(filings: str) -> str:
    return f"""
quotes_in_range AS (
    SELECT * FROM new_quotes JOIN ({filing_ranges(filings)}) USING (ticker)
    WHERE quote_day BETWEEN first_day AND last_day
)"""


LOAD_CONSTITUENTS = (
    f"WITH {LISTED_MEMBERS} SELECT * EXCLUDE (file_id, place) FROM listed_members"
)

LOAD_TICKER_DIRECTORY = f"""
WITH {JSON_DIRECTORY}
SELECT cik_str, ticker, title, {padded_cik("cik_str")} AS cik_padded FROM json_directory
"""

LOAD_COMPANY_FACTS = f"WITH {LANDED_FACTS} SELECT {STORED_FACT} FROM new_facts"

LOAD_FILINGS = f"WITH {LANDED_FILINGS} SELECT {STORED_FILING} FROM new_filings"

LOAD_STOCK_PRICES = f"WITH {LANDED_QUOTES} SELECT {STORED_PRICE} FROM new_quotes"

FACTS_ALL_UNITS = f"""
WITH {LANDED_FACTS}
SELECT ticker, fin_type, unit_name, first_unit, start_date, end_date, val, accession_number,
       fy, fp, form, filed, frame, {MONTH_WINDOW} AS month_window
FROM landed_entries WHERE is_newest
"""

LOAD_MISSING_PRICES = f"""
WITH {LANDED_QUOTES}, {_quotes_in_range_cte("company_filings")}
SELECT {STORED_PRICE} FROM quotes_in_range ANTI JOIN stock_prices USING (ticker)
"""

LOAD_REQUESTED_TICKERS = f"""
WITH {LANDED_FACTS}, {LANDED_FILINGS}, {LANDED_QUOTES}, {_LOADABLE_TICKERS_CTE},
chosen AS (
    SELECT ticker FROM loadable
    INTERSECT SELECT symbol FROM constituents
    INTERSECT SELECT ticker FROM load_requests
    EXCEPT SELECT ticker FROM company_filings
),
added_filings AS (SELECT * FROM new_filings SEMI JOIN chosen USING (ticker)),
{_quotes_in_range_cte(_ALL_FILINGS)},
all_rows (table_name, ticker, added) AS (
    SELECT 'company_facts', ticker, false FROM company_facts
    UNION ALL SELECT 'company_filings', ticker, false FROM company_filings
    UNION ALL SELECT 'stock_prices', ticker, false FROM stock_prices
    UNION ALL SELECT 'company_facts', ticker, true FROM new_facts SEMI JOIN chosen USING (ticker)
    UNION ALL SELECT 'company_filings', ticker, true FROM added_filings
    UNION ALL
    SELECT 'stock_prices', ticker, true FROM quotes_in_range ANTI JOIN stock_prices USING (ticker)
)
SELECT table_name, ticker, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added
FROM all_rows GROUP BY ALL
"""

LOAD_FULL_INDEX = f"""
WITH {LISTED_MEMBERS}, {LANDED_FACTS}, {LANDED_FILINGS}, {LANDED_QUOTES}, {_LOADABLE_TICKERS_CTE},
added_filings AS (SELECT * FROM new_filings SEMI JOIN loadable USING (ticker)),
{_quotes_in_range_cte("added_filings")},
members AS (
    SELECT DISTINCT symbol, symbol IN (SELECT ticker FROM loadable) AS loaded
    FROM listed_members WHERE symbol IS NOT NULL
)
SELECT symbol AS ticker, loaded,
       (SELECT count(*) FROM new_facts f WHERE f.ticker = symbol AND loaded) AS fact_rows,
       (SELECT count(*) FROM added_filings f WHERE f.ticker = symbol) AS filing_rows,
       (SELECT count(*) FROM quotes_in_range q WHERE q.ticker = symbol) AS price_rows,
       CAST(first_day AS VARCHAR) AS min_time, CAST(last_day AS VARCHAR) AS max_time
FROM members LEFT JOIN ({filing_ranges("added_filings")}) ranges ON ranges.ticker = symbol
"""

APPEND_TICKERS_ON_DEMAND = f"""
WITH {JSON_DIRECTORY}, {LANDED_FACTS}, {LANDED_FILINGS}, {LANDED_QUOTES},
requested AS (
    SELECT ticker, cik_str AS cik
    FROM (SELECT DISTINCT ticker FROM load_requests WHERE ticker IS NOT NULL)
    LEFT JOIN (SELECT * FROM json_directory WHERE cik_str IS NOT NULL) USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_id, place) = 1
),
added_facts AS (
    SELECT requested.ticker FROM requested
    JOIN (SELECT cik, max(response_id) AS response_id FROM facts_screened WHERE usable GROUP BY cik)
        USING (cik)
    JOIN landed_entries USING (response_id) WHERE first_unit
),
added_filings AS (
    SELECT requested.ticker, report_date, filing_date FROM requested JOIN landed_filings USING (cik)
    WHERE response_id IN (
        SELECT max(response_id) FROM submissions_screened WHERE usable GROUP BY cik
    )
),
{_quotes_in_range_cte(_ALL_FILINGS)}
SELECT ticker, cik,
       (SELECT count(*) FROM added_facts f WHERE f.ticker = r.ticker) AS facts_added,
       (SELECT count(*) FROM added_filings f WHERE f.ticker = r.ticker) AS filings_added,
       (SELECT count(*) FROM quotes_in_range q WHERE q.ticker = r.ticker AND r.cik IS NOT NULL)
           AS prices_added
FROM requested r
"""

RESUME_STOPPED_LOAD = f"""
WITH {LANDED_FACTS}, {LANDED_QUOTES}, {_quotes_in_range_cte("company_filings")},
loaded AS (
    SELECT DISTINCT ticker, ticker NOT IN (SELECT ticker FROM company_facts) AS lacked_facts,
           ticker NOT IN (SELECT ticker FROM stock_prices) AS lacked_prices
    FROM company_filings
),
resumed AS (
    SELECT *,
           (SELECT count(*) FROM new_facts f WHERE f.ticker = l.ticker AND lacked_facts)
               AS facts_added,
           (SELECT count(*) FROM quotes_in_range q WHERE q.ticker = l.ticker AND lacked_prices)
               AS prices_added
    FROM loaded l WHERE lacked_facts OR lacked_prices
)
SELECT *,
       (NOT lacked_facts OR facts_added > 0) AND (NOT lacked_prices OR prices_added > 0) AS complete
FROM resumed
"""

LOAD_PRICES_FOR_PERIOD = f"""
WITH {LANDED_QUOTES}
SELECT 'period' AS basis, {STORED_PRICE} FROM new_quotes
WHERE quote_day BETWEEN DATE '2022-02-15' AND DATE '2023-08-15'
UNION ALL
SELECT 'lookback', {STORED_PRICE} FROM new_quotes
WHERE epoch(DATE '2024-03-28') - moment BETWEEN 0 AND 2 * 366 * 86400
"""


def _load_cycle_ctes(cycle: str, prev_cycle: str, is_fetched: str) -> str:
    """Build the CTEs for one load cycle, including the resulting facts, filings and prices."""

    def latest_response_sql(feed: str) -> str:
        return (
            f"(SELECT ticker, max(response_id) AS response_id FROM {feed}_screened"
            f" WHERE usable AND {is_fetched} GROUP BY ticker)"
        )

    return f"""
due_{cycle} AS (
    SELECT symbol AS ticker FROM constituents
    INTERSECT SELECT ticker FROM {latest_response_sql("facts")}
    INTERSECT SELECT ticker FROM {latest_response_sql("submissions")}
    EXCEPT SELECT ticker FROM facts_{prev_cycle} EXCEPT SELECT ticker FROM filings_{prev_cycle}
),
facts_{cycle} AS (
    FROM facts_{prev_cycle} UNION ALL
    SELECT ticker FROM landed_entries SEMI JOIN {latest_response_sql("facts")} USING (response_id)
    SEMI JOIN due_{cycle} USING (ticker) WHERE first_unit
),
filings_{cycle} AS (
    FROM filings_{prev_cycle} UNION ALL
    SELECT ticker, report_date, filing_date
    FROM landed_filings SEMI JOIN {latest_response_sql("submissions")} USING (response_id)
    SEMI JOIN due_{cycle} USING (ticker)
),
ranges_{cycle} AS ({filing_ranges(f"filings_{cycle}")}),
prices_{cycle} AS (
    FROM prices_{prev_cycle} UNION ALL
    SELECT ticker FROM landed_quotes SEMI JOIN {latest_response_sql("chart")} USING (response_id)
    JOIN ranges_{cycle} USING (ticker) ANTI JOIN prices_{prev_cycle} USING (ticker)
    WHERE quote_day BETWEEN first_day AND last_day
),
report_{cycle} AS (
    SELECT {cycle} AS cycle_no, t.ticker,
           (SELECT count(*) FROM facts_{cycle} WHERE ticker = t.ticker) AS fact_rows,
           (SELECT count(*) FROM filings_{cycle} WHERE ticker = t.ticker) AS filing_rows,
           (SELECT count(*) FROM prices_{cycle} WHERE ticker = t.ticker) AS price_rows,
           CAST(first_day AS VARCHAR) AS min_time, CAST(last_day AS VARCHAR) AS max_time
    FROM (SELECT ticker FROM facts_{cycle} UNION SELECT ticker FROM filings_{cycle}) t
    LEFT JOIN ranges_{cycle} USING (ticker)
)"""


LOAD_IN_CYCLES = f"""
WITH {LANDED_FACTS}, {LANDED_FILINGS}, {LANDED_QUOTES},
filings_0 AS (SELECT ticker, report_date, filing_date FROM landed_filings LIMIT 0),
facts_0 AS (SELECT ticker FROM filings_0), prices_0 AS (FROM facts_0),
{_load_cycle_ctes("1", "0", "fetched_at < TIMESTAMP '2024-03-30 06:00:00'")}, {_load_cycle_ctes("2", "1", "true")}
FROM report_1 UNION ALL FROM report_2
"""
