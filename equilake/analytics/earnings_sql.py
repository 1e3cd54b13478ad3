"""DuckDB reference query for the earnings surprise analysis."""

from equilake.analytics.closes_sql import CLOSES
from equilake.analytics.periods_sql import FACTS

EARNINGS_SURPRISE_DRIFT = f"""
WITH {FACTS}, {CLOSES},
firsts AS (
    SELECT ticker, end_date, filed, val FROM dated
    WHERE fin_type = 'EarningsPerShare' AND end_date - start_date BETWEEN 80 AND 100
    QUALIFY row_number() OVER (PARTITION BY ticker, end_date ORDER BY filed, val DESC) = 1
),
changes AS (
    SELECT r.ticker, r.end_date, r.filed, r.val - arg_max(p.val, p.end_date) AS change
    FROM firsts r JOIN firsts p
      ON p.ticker = r.ticker AND r.end_date - p.end_date BETWEEN 350 AND 380 AND p.filed <= r.filed
    GROUP BY r.ticker, r.end_date, r.filed, r.val
),
events AS (
    SELECT e.ticker, end_date, CAST(date_trunc('quarter', filed) AS DATE) AS quarter_start,
           change / c0.close_price AS surprise, c2.close_price / c0.close_price - 1 AS reaction,
           c62.close_price / c2.close_price - 1 AS drift
    FROM changes e ASOF JOIN all_returns c0 ON c0.ticker = e.ticker AND filed > c0.trade_date
    JOIN all_returns c2 ON c2.ticker = e.ticker AND c2.day_no = c0.day_no + 2
    JOIN all_returns c62 ON c62.ticker = e.ticker AND c62.day_no = c0.day_no + 62
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY quarter_start) AS n,
           row_number() OVER (PARTITION BY quarter_start ORDER BY surprise, ticker, end_date) AS p
    FROM events
)
SELECT quarter_start, CAST(5 * (p - 1) // n + 1 AS INTEGER) AS quintile, count(*) AS event_count,
       median(reaction) AS median_reaction, median(drift) AS median_drift
FROM ranked GROUP BY ALL
"""
