"""Cleaned daily closes and returns, shared by all price analyses.

`daily_closes` deduplicates to one row per ticker and day, with partial aggregation before the
shuffle. Rows per ticker are then bounded by the number of calendar days, so per-ticker windows and
arrays are safe at any scale.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lag,
    struct,
    trunc,
    unix_date,
    when,
)

from equilake.functions.dates import parse_date_key
from equilake.functions.numbers import is_finite, has_multiple_values
from equilake.operators.columns import evaluate_once

# Close-to-close returns larger than this in absolute value are treated as bad quotes.
MAX_PLAUSIBLE_RETURN = 0.5


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def valid_quotes(prices: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a finite positive price and a valid date, adding `trade_date`."""
    valid_prices = prices.filter(is_finite(col("adj_close")) & (col("adj_close") > 0))
    quotes = evaluate_once(
        valid_prices, trade_date=parse_date_key(col("year_month_day"))
    )
    return quotes.filter(col("ticker").isNotNull() & col("trade_date").isNotNull())


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return the highest valid quote per ticker and `trade_date` as `close_price`."""
    grouped_quotes = valid_quotes(prices).groupBy("ticker", "trade_date")
    return grouped_quotes.agg(F.max("adj_close").alias("close_price"))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `daily_return` relative to the ticker's previous close, regardless of date gaps."""
    previous_close = lag("close_price").over(ticker_date_window())
    return closes.withColumn("daily_return", col("close_price") / previous_close - 1)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute `daily_return` per ticker and `trade_date`, dropping implausible returns."""
    returns = with_returns(daily_closes(prices)).drop("close_price")
    return returns.filter(F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN)


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the mean return across all tickers for each day."""
    market = returns.groupBy("trade_date").agg(
        avg("daily_return").alias("market_return")
    )
    # Safe to broadcast: one row per day, regardless of the number of tickers.
    return returns.join(broadcast(market), "trade_date")


def return_series(prices: DataFrame) -> DataFrame:
    """Collect each ticker's plausible returns into parallel arrays: epoch `days` and `values`."""
    point = struct(unix_date("trade_date").alias("day"), "daily_return")
    series = (
        daily_returns(prices).groupBy("ticker").agg(collect_list(point).alias("points"))
    )
    return series.select(
        "ticker",
        col("points.day").alias("days"),
        col("points.daily_return").alias("values"),
    )


def quarterly_mean_closes(prices: DataFrame) -> DataFrame:
    """Compute `quarter_mean_close` per ticker and calendar `quarter` (its start date)."""
    close = col("close_price")
    # Skip averaging for constant prices, where floating-point error would look like a price change.
    mean_close = when(has_multiple_values(close), avg(close)).otherwise(F.min(close))
    return (
        daily_closes(prices)
        .groupBy("ticker", trunc("trade_date", "quarter").alias("quarter"))
        .agg(mean_close.alias("quarter_mean_close"))
    )
