"""DuckDB reference queries for the price quality checks."""

from equilake.analytics.closes_sql import CLOSES, valid_quotes
from equilake.sources.derived_sql import PRICE_DAY

VALIDATE_STOCK_PRICES = f"""
WITH {CLOSES},
neighboured AS (
    SELECT *, lag(close_price) OVER days AS earlier, lead(close_price) OVER days AS later
    FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, year_month_day, adj_close,
       CASE WHEN trade_date IS NULL THEN 'bad_day'
            WHEN adj_close IS NULL OR NOT isfinite(adj_close) THEN 'no_price'
            WHEN adj_close <= 0 THEN 'not_positive'
            WHEN adj_close < close_price THEN 'conflict'
            WHEN close_price > 5 * earlier AND close_price > 5 * later THEN 'spike'
            WHEN close_price < earlier / 5 AND close_price < later / 5 THEN 'spike'
       END AS reason
FROM (SELECT *, {PRICE_DAY} AS trade_date FROM stock_prices)
LEFT JOIN neighboured USING (ticker, trade_date)
WHERE reason IS NOT NULL
"""

PRICE_GAPS = f"""
WITH {CLOSES},
steps AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
    FROM closes
)
SELECT ticker, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS market_day FROM closes)
  ON market_day > trade_date AND market_day < next_date
GROUP BY ticker, trade_date
"""

PRICE_REVISION_HISTORY = """
WITH timeline AS (
    SELECT ticker, year_month_day, adj_close, update_id, fetched_at FROM price_updates
    UNION
    SELECT ticker, year_month_day, max(adj_close), NULL, NULL
    FROM stock_prices SEMI JOIN price_updates USING (ticker, year_month_day)
    GROUP BY ticker, year_month_day
),
versions AS (
    FROM timeline
    WINDOW history AS (PARTITION BY ticker, year_month_day ORDER BY update_id NULLS FIRST)
    QUALIFY row_number() OVER history = 1 OR adj_close IS DISTINCT FROM lag(adj_close) OVER history
)
SELECT ticker, year_month_day, CAST(row_number() OVER in_order AS INTEGER) AS version_no, adj_close,
       update_id, fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY ticker, year_month_day ORDER BY update_id NULLS FIRST)
"""

PRICE_ADJUSTMENT_EVENTS = f"""
WITH {CLOSES},
ratios AS (
    SELECT ticker, CAST(fetched_at AS DATE) AS fetch_day, adj_close / close_price AS ratio
    FROM ({valid_quotes("price_updates")}) JOIN closes USING (ticker, trade_date)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fetch_day, trade_date ORDER BY update_id DESC
    ) = 1
)
SELECT ticker, fetch_day, count(*) AS matched_days, median(ratio) AS factor,
       if(factor < 0.8 OR factor > 1.25, 'split', 'dividend') AS event_kind
FROM ratios GROUP BY ticker, fetch_day
HAVING matched_days >= 20 AND (factor < 0.999 OR factor > 1.001)
"""
