"""Price revision jobs: point-in-time snapshots, readjusted histories and stale mean detection."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    max_by,
    try_divide,
    when,
)

from equilake.analytics.closes import daily_closes, valid_quotes
from equilake.functions.dates import (
    parse_date_key,
    month_label,
    quarter_label,
    utc_timestamp_literal,
)
from equilake.functions.numbers import is_finite
from equilake.jobs.merge import merge_prices
from equilake.operators.columns import evaluate_once
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    last_per_key,
    union_all,
)
from equilake.quality.prices import (
    PRICE_HISTORY,
    price_adjustment_events,
    price_revision_history,
)
from equilake.schemas import PRICES, TableSpec, columns
from equilake.session import bounded_tasks, materialize
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.warehouse import Warehouse

READJUSTED_PRICES = TableSpec(
    "readjusted_prices",
    columns(
        ticker="string",
        trade_date="date",
        stored_close="double",
        event_day="date",
        factor="double",
        basis="string",
        adj_close="double",
    ),
)
EXAMPLE_TIME = datetime(2024, 2, 15, 20, tzinfo=UTC)

# Relative tolerance for stored means, since floating-point sums depend on summation order.
_MEAN_TOLERANCE = 1e-6


def prices_as_known_at(
    prices: DataFrame, history: DataFrame, time: datetime
) -> DataFrame:
    """Return the price version that was current at `time` for each ticker and day.

    `history` is the `price_revision_history` of `prices`. The highest stored price for a key is
    the initial version and is treated as known at any time.
    """
    stored = prices.select(*PRICES.key, "adj_close", lit(1).alias("version_no"))
    revised = history.filter(col("valid_from") <= utc_timestamp_literal(time)).drop(
        "valid_to"
    )
    return last_per_key(
        union_all(stored, revised), PRICES.key, ["version_no", "adj_close"]
    )


def readjusted_prices(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return stored closes with `adj_close` adjusted for the ticker's latest split or dividend.

    `basis` is 'resent' if the feed has delivered the day since that event, 'scaled' for other days
    before the event, and 'unchanged' otherwise. The factor is relative to the stored closes, so it
    includes earlier events. Stored closes are never modified, so no close is scaled twice.
    """
    events = price_adjustment_events(prices, updates).withColumnRenamed(
        "fetch_day", "event_day"
    )
    latest_events = last_per_key(
        events.select("ticker", "event_day", "factor"), ["ticker"], ["event_day"]
    )
    latest_events = broadcast_if_small(materialize(latest_events))
    join_keys = ["ticker", "trade_date"]
    resent_closes = (
        null_safe_join(valid_quotes(updates), latest_events, ["ticker"])
        .filter(col("fetched_at").cast("date") >= col("event_day"))
        .groupBy(*join_keys)
        .agg(max_by("adj_close", "update_id").alias("resent"))
    )
    stored_close = col("stored_close")
    is_before_event = col("trade_date") < col("event_day")
    basis = when(col("resent").isNotNull(), "resent").when(is_before_event, "scaled")
    adj_close = coalesce(
        "resent", when(is_before_event, stored_close * col("factor")), stored_close
    )
    # Days that the key filter rules out bypass the join, which avoids sorting them.
    key_filter = KeyFilter.of(updates, PRICES.key)
    closes = union_all(
        daily_closes(key_filter.possible(prices)).join(
            resent_closes, join_keys, "left"
        ),
        daily_closes(key_filter.ruled_out(prices)),
    )
    return (
        closes.withColumnRenamed("close_price", "stored_close")
        .join(latest_events, "ticker", "left")
        .withColumns({"basis": basis.otherwise("unchanged"), "adj_close": adj_close})
        .select(*READJUSTED_PRICES.schema.names)
    )


def stale_price_means(stored_prices: DataFrame) -> DataFrame:
    """Find the quarters and months in which price rows have a null or stale mean.

    Returns `current_mean`, `row_count`, `null_rows` and `stale_rows` per `ticker` and
    `period_label`.
    """
    day = col("day")
    price = when(is_finite(col("adj_close")), col("adj_close"))
    period_keys = ["ticker", "period_label"]
    means_by_period = create_map(
        quarter_label(day),
        "quarter_mean_adj_close",
        month_label(day),
        "month_mean_adj_close",
    )
    stored_means = (
        evaluate_once(stored_prices, day=parse_date_key(col("year_month_day")))
        .filter(day.isNotNull())
        .select(
            "ticker",
            "adj_close",
            explode(means_by_period).alias("period_label", "held"),
        )
        .groupBy(*period_keys, "held")
        .agg(
            count("*").alias("rows"),
            F.sum(price).alias("sum"),
            count(price).alias("priced"),
        )
    )
    with bounded_tasks(stored_means):
        stored_means = materialize(stored_means)
    mean = try_divide(F.sum("sum"), F.sum("priced")).alias("current_mean")
    stored = col("held")
    current = col("current_mean")
    exceeds_tolerance = F.abs(stored - current) > _MEAN_TOLERANCE * greatest(
        F.abs(current), lit(1)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        null_safe_join(
            stored_means, stored_means.groupBy(*period_keys).agg(mean), period_keys
        )
        .groupBy(*period_keys, current)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(stored.isNull() & current.isNotNull()).alias("null_rows"),
            count_rows_where(
                stored.isNotNull() & (current.isNull() | exceeds_tolerance)
            ).alias("stale_rows"),
        )
        .filter("null_rows > 0 OR stale_rows > 0")
    )


def run_prices_as_known_at(
    spark: SparkSession, data_dir: DataDir, time: datetime = EXAMPLE_TIME
) -> DataFrame:
    """Write the revision history and use it to reconstruct the full price table as of `time`."""
    data = DataFolder(spark, data_dir)
    history = Warehouse.scratch(spark).table(PRICE_HISTORY)
    history.overwrite(price_revision_history(data.prices, data.read("price_updates")))
    return prices_as_known_at(data.prices, history.read(), time)


def run_readjusted_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write and return the table of stored closes adjusted for splits and dividends."""
    data = DataFolder(spark, data_dir)
    table = Warehouse.scratch(spark).table(READJUSTED_PRICES)
    table.overwrite(readjusted_prices(data.prices, data.read("price_updates")))
    return table.read()


def run_stale_price_means(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the quarterly and monthly means that a plain price merge leaves stale or null."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive=data, bucketed=True)
    merge_prices(warehouse, data.read("price_updates"))
    return stale_price_means(warehouse.read(PRICES))
