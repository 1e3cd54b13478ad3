"""DuckDB SQL reference queries for the output of the refresh jobs."""

from equilake.sources.derived_sql import FACT_KEY, FILING_COLUMNS
from equilake.sources.responses_sql import LANDED_FACTS, LANDED_FILINGS

_CHANGE_TYPE_COUNTS = """
count(*) FILTER (matched = 0) AS inserted,
count(*) FILTER (differing > 0) AS changed,
count(*) FILTER (matched > 0 AND differing = 0) AS unchanged"""

REFRESH_FILINGS = f"""
WITH {LANDED_FILINGS},
incoming AS (
    SELECT ticker, accession_number, struct_pack({FILING_COLUMNS}) AS whole
    FROM new_filings WHERE accession_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY accession_number ORDER BY response_id DESC, place DESC
    ) = 1
),
held AS (SELECT accession_number, struct_pack({FILING_COLUMNS}) AS whole FROM company_filings),
judged AS (
    SELECT ticker, accession_number, count(held.whole) AS matched,
           count(held.whole) FILTER (held.whole IS DISTINCT FROM incoming.whole) AS differing
    FROM incoming LEFT JOIN held USING (accession_number) GROUP BY ALL
)
SELECT ticker, {_CHANGE_TYPE_COUNTS} FROM judged GROUP BY ticker
"""

REFRESH_COMPANY_FACTS = f"""
WITH {LANDED_FACTS},
incoming AS (
    SELECT ticker, to_json([{FACT_KEY}]) AS fact, val
    FROM new_facts WHERE accession_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY place DESC) = 1
),
held AS (SELECT to_json([{FACT_KEY}]) AS fact, val FROM company_facts),
judged AS (
    SELECT ticker, incoming.fact, count(held.fact) AS matched,
           count(held.fact) FILTER (held.val IS DISTINCT FROM incoming.val) AS differing
    FROM incoming LEFT JOIN held ON held.fact = incoming.fact GROUP BY ALL
),
totals AS (SELECT ticker, {_CHANGE_TYPE_COUNTS}, sum(matched) AS replaced FROM judged GROUP BY ticker)
SELECT * EXCLUDE (replaced),
       CAST((SELECT count(*) FROM company_facts f WHERE f.ticker = t.ticker) - replaced AS BIGINT)
           AS kept
FROM totals t
"""
