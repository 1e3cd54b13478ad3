"""Per-ticker price analytics: period means, bars, rolling statistics, drawdowns and betas."""

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lag,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from equilake.analytics.closes import (
    daily_closes,
    daily_returns,
    ticker_date_window,
    with_market_return,
    with_returns,
)
from equilake.functions.dates import month_label, quarter_label
from equilake.functions.numbers import pearson, has_multiple_values
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import monthly_totals

TRADING_DAYS_PER_YEAR = 252
_MIN_RETURNS_FOR_BETA = 60
_EMA_SPANS = (12, 26)
# Weight of the latest squared return in the EWMA variance, as in RiskMetrics.
_VARIANCE_WEIGHT = 0.06


def price_period_means(prices: DataFrame) -> DataFrame:
    """Compute each ticker's mean price per quarter ('Q1-2021') and per month ('Month1-2021')."""
    labels = array(quarter_label(col("month")), month_label(col("month")))
    return (
        monthly_totals(prices)
        .withColumn("period_label", explode(labels))
        .groupBy("ticker", "period_label")
        .agg(
            try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                "mean_adj_close"
            ),
            F.sum("price_count").alias("price_count"),
        )
    )


def monthly_closes(prices: DataFrame) -> DataFrame:
    """Build monthly bars per ticker, including `last_day` and the previous month's last close."""
    bars = (
        daily_closes(prices)
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(
            min_by("close_price", "trade_date").alias("first_close"),
            max_by("close_price", "trade_date").alias("last_close"),
            F.max("close_price").alias("high_close"),
            F.min("close_price").alias("low_close"),
            count("*").alias("close_count"),
            F.max("trade_date").alias("last_day"),
        )
    )
    window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return bars.withColumn(
        "previous_close", when(is_consecutive, lag("last_close").over(window))
    ).withColumn("month_return", col("last_close") / col("previous_close") - 1)


def monthly_price_bars(prices: DataFrame) -> DataFrame:
    """Compute each month's first, last, high and low close and its month-over-month return."""
    return monthly_closes(prices).drop("last_day", "previous_close")


def price_rolling_statistics(prices: DataFrame) -> DataFrame:
    """Compute each close's return, 50- and 200-day means, 252-day high and 20-day volatility.

    Spark recomputes a sliding window aggregate for every row. Long frames are therefore built from
    shorter ones (10, then 50 closes), which takes a tenth of the work and loses no precision.
    """
    window = ticker_date_window()

    def trailing_window(size: int) -> WindowSpec:
        return window.rowsBetween(1 - size, Window.currentRow)

    def build_lags(column: str, *offsets: int) -> list[Column]:
        return [lag(column, offset).over(window) for offset in offsets]

    volatility = stddev_samp("daily_return").over(trailing_window(20)) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    short_window_stats = {
        "sum_10": when(
            row_number().over(window) >= 10,
            F.sum("close_price").over(trailing_window(10)),
        ),
        "high_10": F.max("close_price").over(trailing_window(10)),
    }
    medium_window_stats = {
        "sum_50": sum(build_lags("sum_10", 10, 20, 30, 40), col("sum_10")),
        "high_50": greatest("high_10", *build_lags("high_10", 10, 20, 30, 40)),
        "volatility_20": when(row_number().over(window) > 20, volatility),
    }
    closes = with_returns(daily_closes(prices))
    return (
        closes.withColumns(short_window_stats)
        .withColumns(medium_window_stats)
        .select(
            *closes.columns,
            (col("sum_50") / 50).alias("mean_50"),
            (sum(build_lags("sum_50", 50, 100, 150), col("sum_50")) / 200).alias(
                "mean_200"
            ),
            greatest("high_50", *build_lags("high_50", 50, 100, 150, 200, 202)).alias(
                "high_252"
            ),
            "volatility_20",
        )
    )


def price_exponential_averages(prices: DataFrame) -> DataFrame:
    """Compute 12- and 26-day exponential moving averages and EWMA volatility for each close.

    No window function expresses the recurrence, so it runs in pandas, one ticker at a time.
    """

    def add_ewma_columns(closes: pa.Table) -> pa.Table:
        closes = closes.sort_by("trade_date")
        price = pd.Series(closes["close_price"].to_numpy())
        metrics = {
            f"ema_{span}": price.ewm(span=span, adjust=False).mean()
            for span in _EMA_SPANS
        }
        squared_return = (price / price.shift() - 1) ** 2
        variance = squared_return.ewm(alpha=_VARIANCE_WEIGHT, adjust=False).mean()
        metrics["ewma_volatility"] = variance**0.5
        for name, values in metrics.items():
            closes = closes.append_column(name, pa.array(values, pa.float64()))
        return closes

    schema = (
        "ticker string, trade_date date, close_price double,"
        " ema_12 double, ema_26 double, ewma_volatility double"
    )
    return daily_closes(prices).groupBy("ticker").applyInArrow(add_ewma_columns, schema)


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    date_tiebreaker = (-unix_date("trade_date")).alias("earliness")
    peak = F.max(struct("close_price", date_tiebreaker, "trade_date")).over(
        ticker_date_window()
    )
    drawdown = (1 - col("close_price") / col("peak.close_price")).alias("drawdown")
    trough = F.max(struct(drawdown, date_tiebreaker, "trade_date", "peak"))
    has_recovered = (col("trade_date") > col("trough.trade_date")) & (
        col("close_price") >= col("trough.peak.close_price")
    )

    def min_date_if_drawdown(date_col: Column) -> Column:
        return F.min(when(col("trough.drawdown") > 0, date_col))

    return (
        daily_closes(prices)
        .withColumn("peak", peak)
        .withColumn("trough", trough.over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            F.max("trough.drawdown").alias("max_drawdown"),
            min_date_if_drawdown(col("trough.peak.trade_date")).alias("peak_date"),
            min_date_if_drawdown(col("trough.trade_date")).alias("trough_date"),
            min_date_if_drawdown(when(has_recovered, col("trade_date"))).alias(
                "recovery_date"
            ),
        )
    )


def market_betas(prices: DataFrame) -> DataFrame:
    """Regress daily returns on the equal-weighted market return, per ticker and year."""
    stock = col("daily_return")
    market = col("market_return")
    beta = when(
        has_multiple_values(market),
        try_divide(covar_pop(stock, market), var_pop(market)),
    )
    return (
        with_market_return(daily_returns(prices))
        .groupBy("ticker", year("trade_date").alias("return_year"))
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (avg(stock) - beta * avg(market)).alias("alpha"),
            (pearson(stock, market) ** 2).alias("r_squared"),
        )
        .where(col("return_count") >= _MIN_RETURNS_FOR_BETA)
    )


def run_price_period_means(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Average each ticker's prices by calendar quarter and month."""
    return price_period_means(DataFolder(spark, data_dir).prices)


def run_monthly_price_bars(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resample daily closes into monthly bars with returns."""
    return monthly_price_bars(DataFolder(spark, data_dir).prices)


def run_price_rolling_statistics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute returns, moving averages, yearly highs and volatility for every close."""
    return price_rolling_statistics(DataFolder(spark, data_dir).prices)


def run_price_exponential_averages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exponential moving averages over each ticker's full price history."""
    return price_exponential_averages(DataFolder(spark, data_dir).prices)


def run_max_drawdowns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each ticker's maximum drawdown."""
    return max_drawdowns(DataFolder(spark, data_dir).prices)


def run_market_betas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each ticker's yearly beta and alpha against the market."""
    return market_betas(DataFolder(spark, data_dir).prices)
