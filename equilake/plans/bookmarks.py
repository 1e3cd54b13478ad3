"""Bookmarks: each ticker's filing date range, which determines the prices to retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from equilake.functions.dates import parse_date_key
from equilake.operators.columns import evaluate_once
from equilake.operators.keyed import null_safe_join
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import filing_day


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in `df`."""
    return df.select("ticker").filter(col("ticker").isNotNull()).distinct()


def anti_join_on_ticker(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` whose ticker does not appear in `right`."""
    return left.join(distinct_tickers(right), "ticker", "left_anti")


def filing_ranges(filings: DataFrame) -> DataFrame:
    """Return each ticker's filing `first_day` and `last_day`, null if no filing has a date."""
    return (
        filings.select("ticker", filing_day().alias("day"))
        .groupBy("ticker")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def filing_bookmarks(filings: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return the latest and earliest filing dates as yyyy-MM-dd strings, for one or all tickers."""
    if ticker is not None:
        filings = filings.filter(col("ticker") == ticker)
    return filing_ranges(filings).select(
        "ticker",
        col("last_day").cast("string").alias("max_time"),
        col("first_day").cast("string").alias("min_time"),
    )


def ranges_without_prices(filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the filing date ranges of tickers with no price rows."""
    return anti_join_on_ticker(filing_ranges(filings), prices)


def prices_in_bookmark_range(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Filter prices to each ticker's filing date range, inclusive."""
    dated_prices = evaluate_once(prices, _day=parse_date_key(col("year_month_day")))
    return (
        null_safe_join(dated_prices, filing_ranges(filings), ["ticker"])
        .filter(col("_day").between(col("first_day"), col("last_day")))
        .select(*prices.columns)
    )


def run_ingested_tickers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the ingested tickers. A ticker counts as ingested once its filings are stored."""
    return distinct_tickers(DataFolder(spark, data_dir).read_if_any("company_filings"))


def run_filing_bookmarks(
    spark: SparkSession, data_dir: DataDir, ticker: str | None = None
) -> DataFrame:
    """Return the earliest and latest filing dates per ticker, optionally for a single ticker."""
    return filing_bookmarks(DataFolder(spark, data_dir).filings, ticker)


def run_tickers_missing_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the tickers that have filings but no prices, with the date range to backfill."""
    data = DataFolder(spark, data_dir)
    return ranges_without_prices(data.filings, data.prices)


def run_prices_in_bookmark_range(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stored prices within each ticker's filing date range."""
    data = DataFolder(spark, data_dir)
    return prices_in_bookmark_range(data.prices, data.filings)
