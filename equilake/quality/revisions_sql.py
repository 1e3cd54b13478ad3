"""DuckDB reference queries for the price revision jobs."""

from equilake.analytics.closes_sql import CLOSES, valid_quotes
from equilake.jobs.merge_sql import MERGE_STOCK_PRICES
from equilake.quality.prices_sql import PRICE_ADJUSTMENT_EVENTS, PRICE_REVISION_HISTORY
from equilake.sources.derived_sql import PRICE_DAY

PRICES_AS_KNOWN_AT = f"""
SELECT ticker, year_month_day, adj_close, version_no, update_id, valid_from
FROM ({PRICE_REVISION_HISTORY})
WHERE update_id IS NULL OR valid_from <= TIMESTAMP '2024-02-15 20:00:00'
QUALIFY version_no = max(version_no) OVER (PARTITION BY ticker, year_month_day)
UNION ALL
SELECT ticker, year_month_day, max(adj_close), 1, NULL, NULL
FROM stock_prices ANTI JOIN price_updates USING (ticker, year_month_day) GROUP BY 1, 2
"""

READJUSTED_PRICES = f"""
WITH {CLOSES},
events AS (
    SELECT ticker, max(fetch_day) AS event_day, arg_max(factor, fetch_day) AS factor
    FROM ({PRICE_ADJUSTMENT_EVENTS}) GROUP BY ticker
),
resent AS (
    SELECT ticker, trade_date, arg_max(adj_close, update_id) AS price
    FROM ({valid_quotes("price_updates")}) JOIN events USING (ticker)
    WHERE fetched_at >= event_day GROUP BY ALL
)
SELECT ticker, trade_date, close_price AS stored_close, event_day, factor,
       CASE WHEN price IS NOT NULL THEN 'resent' WHEN trade_date < event_day THEN 'scaled'
            ELSE 'unchanged' END AS basis,
       CASE basis WHEN 'resent' THEN price WHEN 'scaled' THEN close_price * factor
            ELSE close_price END AS adj_close
FROM closes LEFT JOIN events USING (ticker) LEFT JOIN resent USING (ticker, trade_date)
"""

STALE_PRICE_MEANS = f"""
WITH merged AS (
    SELECT *, {PRICE_DAY} AS day FROM ({MERGE_STOCK_PRICES}) WHERE day IS NOT NULL
),
periods (ticker, period_label, adj_close, held) AS (
    SELECT ticker, 'Q' || quarter(day) || '-' || year(day), adj_close, quarter_mean_adj_close
    FROM merged
    UNION ALL
    SELECT ticker, 'Month' || month(day) || '-' || year(day), adj_close, month_mean_adj_close
    FROM merged
)
SELECT ticker, period_label, current_mean, count(*) AS row_count,
       count(*) FILTER (held IS NULL AND current_mean IS NOT NULL) AS null_rows,
       count(held) FILTER (
           current_mean IS NULL OR abs(held - current_mean) > 1e-6 * greatest(1, abs(current_mean))
       ) AS stale_rows
FROM (
    SELECT *, avg(adj_close) FILTER (isfinite(adj_close)) OVER (PARTITION BY ticker, period_label)
                  AS current_mean
    FROM periods
)
GROUP BY 1, 2, 3 HAVING null_rows + stale_rows > 0
"""
