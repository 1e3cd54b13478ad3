"""Price quality checks: invalid rows, missing trading days, revisions and stale adjustments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    median,
    struct,
    when,
)

from equilake.analytics.closes import daily_closes, ticker_date_window, valid_quotes
from equilake.functions.dates import to_date_key, parse_date_key
from equilake.functions.numbers import is_finite, has_multiple_values
from equilake.operators.columns import evaluate_once
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import broadcast_if_small, null_safe_join, union_all
from equilake.operators.ordering import with_position
from equilake.schemas import PRICE_FIELDS, PRICES, TableSpec, columns
from equilake.session import materialize, materialize_large
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.warehouse import Warehouse

CLEAN_PRICES = TableSpec("clean_prices", PRICE_FIELDS)
PRICE_QUARANTINE = TableSpec("price_quarantine", columns(PRICE_FIELDS, reason="string"))
PRICE_HISTORY = TableSpec(
    "price_history",
    columns(
        ticker="string",
        year_month_day="string",
        version_no="integer",
        adj_close="double",
        update_id="long",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
    ),
)

_SPIKE_FACTOR = 5
_MIN_RESENT_DAYS = 20
# Factors in the first range are rounding noise; those outside the second are too big for a dividend.
_UNCHANGED_FACTORS = (0.999, 1.001)
_DIVIDEND_FACTORS = (0.8, 1.25)


def validate_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split prices into clean rows, one per ticker and date, and rejected rows with a `reason`.

    The first matching reason is used: 'bad_day', 'no_price', 'not_positive', 'conflict' (the same
    date has a higher price) or 'spike' (over 5x, or under 1/5 of, both adjacent closes).
    """
    keys = ["ticker", "trade_date"]
    price = col("adj_close")
    close = col("close_price")
    prev_close = lag(close).over(ticker_date_window())
    next_close = lead(close).over(ticker_date_window())
    is_spike_up = (close > _SPIKE_FACTOR * prev_close) & (
        close > _SPIKE_FACTOR * next_close
    )
    is_spike_down = (close < prev_close / _SPIKE_FACTOR) & (
        close < next_close / _SPIKE_FACTOR
    )
    closes = materialize(
        valid_quotes(prices)
        .groupBy(*keys)
        .agg(
            F.max(price).alias("close_price"),
            has_multiple_values(price).alias("is_disputed"),
        )
        .withColumn("is_spike", coalesce(is_spike_up | is_spike_down, lit(False)))
    )
    clean = closes.filter(~col("is_spike")).select(
        "ticker",
        to_date_key(col("trade_date")).alias("year_month_day"),
        close.alias("adj_close"),
    )

    reason = (
        when(col("trade_date").isNull(), "bad_day")
        .when(~is_finite(price), "no_price")
        .when(price <= 0, "not_positive")
        .when(price < close, "conflict")
        .when(col("is_spike"), "spike")
    )
    dated_prices = evaluate_once(
        prices, trade_date=parse_date_key(col("year_month_day"))
    )
    flagged_closes = broadcast_if_small(
        closes.filter(col("is_disputed") | col("is_spike"))
    )
    rejected = (
        null_safe_join(dated_prices, flagged_closes, keys, "left")
        .select(*PRICE_FIELDS.names, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    return clean, rejected


def price_gaps(prices: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each ticker's first and last close.

    A trading day is a date on which any ticker has a close. Trading days are numbered and gaps are
    detected as jumps in a ticker's sequence, which avoids generating a row per missing day.
    """
    quotes = valid_quotes(prices).select("ticker", "trade_date")
    indexed_dates = with_position(
        quotes.select("trade_date").distinct(), [], ["trade_date"]
    )
    trading_days = materialize(indexed_dates.select("position", "trade_date"))

    def broadcast_calendar(index_col: str, date_col: str) -> DataFrame:
        # Safe to broadcast: at most one row per date, regardless of the number of tickers.
        return broadcast(trading_days.toDF(index_col, date_col))

    prev_day_no = lag("day_no").over(Window.partitionBy("ticker").orderBy("day_no"))
    missing_days = col("last_no") - col("first_no") + 1
    return (
        quotes.distinct()
        .join(broadcast_calendar("day_no", "trade_date"), "trade_date")
        .withColumns({"first_no": prev_day_no + 1, "last_no": col("day_no") - 1})
        .filter(missing_days > 0)
        .join(broadcast_calendar("first_no", "gap_start"), "first_no")
        .join(broadcast_calendar("last_no", "gap_end"), "last_no")
        .select("ticker", "gap_start", "gap_end", missing_days.alias("missing_days"))
    )


def price_revision_history(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each updated price, with `valid_from` and `valid_to`.

    The stored price, if any, is the first version. Updates that don't change the price are skipped.
    """
    keys = PRICES.key
    distinct_updates = updates.select(
        *keys, "adj_close", "update_id", col("fetched_at").alias("valid_from")
    ).distinct()
    stored_prices = (
        null_safe_join(prices, updates.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max("adj_close").alias("adj_close"))
    )
    timeline = with_position(
        union_all(distinct_updates, stored_prices),
        keys,
        ["update_id"],
        neighbours=["adj_close"],
    )
    is_unchanged = col("previous").eqNullSafe(struct("adj_close"))
    versions = timeline.filter(~is_unchanged).select(*distinct_updates.columns)
    return with_position(
        versions, keys, ["update_id"], neighbours=["valid_from"]
    ).select(
        *keys,
        (col("position") + 1).cast("int").alias("version_no"),
        "adj_close",
        "update_id",
        "valid_from",
        col("next.valid_from").alias("valid_to"),
    )


def price_adjustment_events(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Detect fetches that rescaled a ticker's price history, indicating a split or dividend.

    `factor` is the median ratio of the refetched prices to the stored closes.
    """
    latest_updates = (
        valid_quotes(updates)
        .groupBy(
            "ticker", "trade_date", col("fetched_at").cast("date").alias("fetch_day")
        )
        .agg(max_by("adj_close", "update_id").alias("adj_close"))
    )
    event_kind = when(col("factor").between(*_DIVIDEND_FACTORS), "dividend").otherwise(
        "split"
    )
    # Pre-filter to the updated keys: few stored dates are refetched, and only those yield a ratio.
    closes = daily_closes(KeyFilter.of(updates, PRICES.key).possible(prices))
    return materialize_large(
        latest_updates.join(closes, ["ticker", "trade_date"])
        .groupBy("ticker", "fetch_day")
        .agg(
            count("*").alias("matched_days"),
            # Group size is bounded: at most one ratio per calendar day.
            median(col("adj_close") / col("close_price")).alias("factor"),
        )
        .filter(col("matched_days") >= _MIN_RESENT_DAYS)
        .filter(~col("factor").between(*_UNCHANGED_FACTORS))
        .withColumn("event_kind", event_kind)
    )


def run_validate_stock_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write the clean and quarantine price tables, and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    clean, rejected = validate_prices(DataFolder(spark, data_dir).prices)
    warehouse.table(CLEAN_PRICES).overwrite(clean)
    warehouse.table(PRICE_QUARANTINE).overwrite(rejected)
    return warehouse.read(PRICE_QUARANTINE)


def run_price_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the ranges of trading days whose prices need to be backfilled."""
    return price_gaps(DataFolder(spark, data_dir).prices)


def run_price_revision_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write and return the price revision history, which supports point-in-time queries."""
    data = DataFolder(spark, data_dir)
    table = Warehouse.scratch(spark).table(PRICE_HISTORY)
    table.overwrite(price_revision_history(data.prices, data.read("price_updates")))
    return table.read()


def run_price_adjustment_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect the splits and dividends that have made stored adjusted closes stale."""
    data = DataFolder(spark, data_dir)
    return price_adjustment_events(data.prices, data.read("price_updates"))
