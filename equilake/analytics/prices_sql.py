"""DuckDB reference queries for the price history jobs."""

from equilake.analytics.closes_sql import CLOSES, pearson
from equilake.sources.derived_sql import PRICE_DAY

PRICE_PERIOD_MEANS = f"""
SELECT ticker, period_label, avg(adj_close) FILTER (isfinite(adj_close)) AS mean_adj_close,
       count(*) FILTER (isfinite(adj_close)) AS price_count
FROM (
    SELECT *, unnest(['Q' || quarter(d), 'Month' || month(d)]) || '-' || year(d) AS period_label
    FROM (SELECT *, {PRICE_DAY} AS d FROM stock_prices) WHERE d IS NOT NULL
)
GROUP BY ALL
"""

MONTHLY_PRICE_BARS = f"""
WITH {CLOSES},
bars AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           arg_min(close_price, trade_date) AS first_close,
           arg_max(close_price, trade_date) AS last_close,
           max(close_price) AS high_close, min(close_price) AS low_close, count(*) AS close_count
    FROM closes GROUP BY ALL
)
SELECT b.*, b.last_close / a.last_close - 1 AS month_return
FROM bars b LEFT JOIN bars a
  ON a.ticker = b.ticker AND a.month_start + INTERVAL 1 MONTH = b.month_start
"""

PRICE_ROLLING_STATISTICS = f"""
WITH {CLOSES}
SELECT ticker, trade_date, close_price, daily_return,
       CASE WHEN day_no >= 50 THEN avg(close_price) OVER (days ROWS 49 PRECEDING) END AS mean_50,
       CASE WHEN day_no >= 200 THEN avg(close_price) OVER (days ROWS 199 PRECEDING) END AS mean_200,
       max(close_price) OVER (days ROWS 251 PRECEDING) AS high_252,
       CASE WHEN day_no > 20
            THEN stddev_samp(daily_return) OVER (days ROWS 19 PRECEDING) * sqrt(252)
       END AS volatility_20
FROM all_returns WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
"""

PRICE_EXPONENTIAL_AVERAGES = f"""
WITH {CLOSES},
histories AS (
    SELECT *, list(close_price) OVER days AS prices,
           (list(daily_return * daily_return) OVER days)[2:] AS squares
    FROM all_returns WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, trade_date, close_price,
       list_reduce(prices, lambda ema, price: ema + 2 / 13 * (price - ema)) AS ema_12,
       list_reduce(prices, lambda ema, price: ema + 2 / 27 * (price - ema)) AS ema_26,
       CASE WHEN day_no > 1
            THEN sqrt(list_reduce(squares, lambda level, square: 0.94 * level + 0.06 * square))
       END AS ewma_volatility
FROM histories
"""

MAX_DRAWDOWNS = f"""
WITH {CLOSES},
troughs AS (
    SELECT ticker, peak, 1 - close_price / peak AS max_drawdown,
           CASE WHEN max_drawdown > 0 THEN trade_date END AS trough_date
    FROM (
        SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
        FROM closes
    )
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY max_drawdown DESC, trade_date) = 1
)
SELECT ticker, max_drawdown,
       min(trade_date) FILTER (close_price = peak AND trade_date <= trough_date) AS peak_date,
       trough_date,
       min(trade_date) FILTER (close_price >= peak AND trade_date > trough_date) AS recovery_date
FROM troughs JOIN closes USING (ticker) GROUP BY ALL
"""

MARKET_BETAS = f"""
WITH {CLOSES}
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS return_year, count(*) AS return_count,
       CASE WHEN min(market_return) < max(market_return)
            THEN regr_slope(daily_return, market_return) END AS beta,
       CASE WHEN min(market_return) < max(market_return)
            THEN regr_intercept(daily_return, market_return) END AS alpha,
       pow({pearson("daily_return", "market_return")}, 2) AS r_squared
FROM plausible_returns GROUP BY ticker, return_year HAVING return_count >= 60
"""
