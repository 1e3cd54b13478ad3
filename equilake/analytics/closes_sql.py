"""DuckDB common table expressions for closes and returns."""

from equilake.sources.derived_sql import PRICE_DAY


def valid_quotes(table: str) -> str:
    return (
        f"SELECT *, {PRICE_DAY} AS trade_date FROM {table}"
        " WHERE trade_date IS NOT NULL AND isfinite(adj_close) AND adj_close > 0"
    )


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


CLOSES = f"""
closes AS (
    SELECT ticker, trade_date, max(adj_close) AS close_price
    FROM ({valid_quotes("stock_prices")}) GROUP BY ALL
),
all_returns AS (
    SELECT *, close_price / lag(close_price) OVER days - 1 AS daily_return,
           row_number() OVER days AS day_no
    FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
),
plausible_returns AS (
    SELECT ticker, trade_date, daily_return,
           avg(daily_return) OVER (PARTITION BY trade_date) AS market_return
    FROM all_returns WHERE daily_return BETWEEN -0.5 AND 0.5
),
quarter_means AS (
    SELECT ticker, date_trunc('quarter', trade_date) AS quarter_start,
           if(min(close_price) = max(close_price), min(close_price), avg(close_price))
               AS quarter_mean_close
    FROM closes GROUP BY ALL
),
month_ends AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           max(trade_date) AS last_day, arg_max(close_price, trade_date) AS last_close
    FROM closes GROUP BY ALL
)"""
