"""Brute-force DuckDB reference queries for the peer jobs."""

from equilake.analytics.closes_sql import CLOSES, pearson

_CONNECTED_COMPONENTS_SQL = """
reach (ticker, other) AS (
    SELECT ticker, ticker FROM nodes
    UNION SELECT ticker, target FROM reach JOIN edges ON source = other
),
grouped AS (SELECT ticker, min(other) AS group_ticker, count(*) AS size FROM reach GROUP BY ALL)"""


def _peer_pairs_cte(group_col: str, min_days: int) -> str:
    return f"""
members AS (FROM plausible_returns JOIN constituents ON symbol = ticker WHERE {group_col} IS NOT NULL),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, {group_col}, count(*) AS common_days,
           {pearson("a.daily_return", "b.daily_return")} AS correlation
    FROM members a JOIN members b USING ({group_col}, trade_date)
    WHERE a.ticker <> b.ticker GROUP BY 1, 2, 3 HAVING common_days >= {min_days}
)"""


COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT ticker, cik FROM company_filings
    UNION SELECT ticker, cik FROM filing_updates
    UNION SELECT symbol, cik FROM constituents
),
nodes AS (SELECT DISTINCT ticker FROM links),
edges AS (SELECT a.ticker AS source, b.ticker AS target FROM links a JOIN links b USING (cik)),
{_CONNECTED_COMPONENTS_SQL},
numbers AS (
    SELECT group_ticker, count(DISTINCT cik) AS cik_count
    FROM grouped JOIN links USING (ticker) GROUP BY ALL
)
SELECT ticker, group_ticker, size AS ticker_count, cik_count
FROM grouped JOIN numbers USING (group_ticker)
"""

PEER_RETURN_CORRELATIONS = f"""
WITH {CLOSES}, {_peer_pairs_cte("sub_industry", 60)} FROM pairs WHERE ticker_a < ticker_b
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {CLOSES}, {_peer_pairs_cte("sector", 120)},
nodes AS (SELECT ticker, sector FROM members GROUP BY ALL HAVING count(*) >= 120),
edges AS (SELECT ticker_a AS source, ticker_b AS target FROM pairs WHERE correlation >= 0.7),
{_CONNECTED_COMPONENTS_SQL}
SELECT ticker, sector, group_ticker, size AS group_size,
       (SELECT count(*) FROM edges WHERE source = ticker) AS link_count
FROM nodes JOIN grouped USING (ticker)
"""

SIMILAR_REPORTERS = """
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS size
    FROM (SELECT DISTINCT ticker, fin_type FROM company_facts)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, CAST(count(*) AS INTEGER) AS shared_concepts,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM uses a JOIN uses b USING (fin_type)
WHERE a.ticker < b.ticker GROUP BY a.ticker, b.ticker, a.size, b.size HAVING jaccard >= 0.8
"""

CLOSEST_PEERS = f"""
WITH {CLOSES}, {_peer_pairs_cte("sector", 60)}
SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER)
              AS peer_rank
FROM (SELECT ticker_a AS ticker, ticker_b AS peer, round(correlation, 9) AS correlation FROM pairs)
WHERE correlation IS NOT NULL QUALIFY peer_rank <= 5
"""

EQUAL_REPORTERS = """
SELECT ticker, CAST(len(concepts) AS INTEGER) AS concept_count,
       min(ticker) OVER alike AS group_ticker, count(*) OVER alike AS group_size
FROM (SELECT ticker, list_sort(list(DISTINCT fin_type)) AS concepts FROM company_facts GROUP BY 1)
WINDOW alike AS (PARTITION BY concepts)
"""
