"""Streaming jobs that keep tables up to date as update files and price charts arrive.

Each `stream_*` function starts a query and returns it. With a trigger interval `every` (such as
"1 minute") the query keeps running; without one, it stops after processing the available data.
Results do not depend on arrival order, batch size or restarts.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from equilake.analytics.periods import PERIOD, PERIOD_FIELDS, valid_facts
from equilake.jobs.cleanup import quarantine
from equilake.jobs.merge import (
    merge_facts,
    merge_filings,
    price_means_refresh,
    refresh_prices,
)
from equilake.operators.keyed import last_per_key
from equilake.plans.bookmarks import filing_bookmarks
from equilake.schemas import (
    FACT_FIELDS,
    FACTS,
    FILING_FIELDS,
    FILINGS,
    PRICE_FIELDS,
    PRICES,
    VERSION,
    TableSpec,
    columns,
)
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.responses import CHART_FEED, explode_quotes, validate_responses
from equilake.sources.warehouse import Warehouse
from equilake.streaming.runner import (
    run_stream_to_completion,
    start_foreach_batch_sink,
    deduplicate_updates,
)

BOOKMARKS = TableSpec(
    "filing_bookmarks",
    columns(ticker="string", min_time="string", max_time="string", widened="boolean"),
    key=("ticker",),
)
LATEST_FACTS = TableSpec(
    "latest_facts",
    columns(
        PERIOD_FIELDS,
        val="double",
        accession_number="string",
        filed="date",
        update_id="long",
        update_count="long",
    ),
    key=PERIOD,
    partition_by="ticker",
)


def stream_prices(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert streamed price updates into the price table and refresh its mean prices."""
    return start_foreach_batch_sink(
        warehouse, PRICES, updates, partial(refresh_prices, warehouse), every
    )


def stream_filings(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert streamed filing updates into the filings table."""
    return start_foreach_batch_sink(
        warehouse, FILINGS, updates, partial(merge_filings, warehouse), every
    )


def stream_facts(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert streamed fact updates into the facts table."""
    return start_foreach_batch_sink(
        warehouse, FACTS, updates, partial(merge_facts, warehouse), every
    )


def stream_charts(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest chart quote for each ticker and day into the price table.

    Quotes with a null price are ignored. Invalid responses are quarantined.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        quarantine(warehouse, validate_responses(batch_df, CHART_FEED))
        order_by = ["response_id", "position"]
        quotes = explode_quotes(batch_df).filter(col("adj_close").isNotNull())
        latest_quotes = last_per_key(
            quotes.select(*PRICE_FIELDS.names, *order_by), PRICES.key, order_by
        )
        warehouse.table(PRICES).upsert(
            latest_quotes.drop("position"), "response_id", price_means_refresh()
        )

    # The price update stream writes to the same table, so this one needs a separate checkpoint.
    return start_foreach_batch_sink(
        warehouse, replace(PRICES, name="chart_prices"), responses, ingest_batch, every
    )


def stream_bookmarks(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain date ranges in `filing_bookmarks` that cover all stored and streamed filings.

    A bookmark's range never shrinks. `widened` flags tickers that now need a longer price history
    than the stored filings required.
    """
    table = warehouse.table(BOOKMARKS)
    if not table.exists():
        initial_bookmarks = filing_bookmarks(warehouse.read(FILINGS))
        table.overwrite(initial_bookmarks.withColumn("widened", lit(False)))

    def widen_bookmarks(batch_df: DataFrame) -> None:
        batch_bookmarks = filing_bookmarks(batch_df).toDF(
            "ticker", "new_max", "new_min"
        )
        min_time = least("min_time", "new_min")
        max_time = greatest("max_time", "new_max")
        is_unchanged = min_time.eqNullSafe(col("min_time")) & max_time.eqNullSafe(
            col("max_time")
        )
        is_widened = ~is_unchanged | coalesce("widened", lit(False))
        table.overwrite(
            table.read()
            .join(batch_bookmarks, "ticker", "full")
            .withColumns(
                {"min_time": min_time, "max_time": max_time, "widened": is_widened}
            )
        )

    return start_foreach_batch_sink(
        warehouse, BOOKMARKS, updates, widen_bookmarks, every
    )


def stream_latest_facts(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each period's latest value and update count in `latest_facts`.

    Updates are ordered by filing date, then update id, so a resent old filing cannot overwrite a
    newer one.
    """
    facts = valid_facts(updates).select(
        *PERIOD, "val", "accession_number", "filed", "update_id"
    )
    latest_facts = last_per_key(
        deduplicate_updates(facts),
        PERIOD,
        ["filed", "update_id"],
        count("*").alias("update_count"),
    )
    upsert_batch = partial(warehouse.table(LATEST_FACTS).upsert, version="update_count")
    return start_foreach_batch_sink(
        warehouse, LATEST_FACTS, latest_facts, upsert_batch, every
    )


def run_stream_price_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the price updates into the stored prices, and return the table."""
    warehouse = run_stream_to_completion(
        spark, data_dir, stream_prices, "price_updates"
    )
    return warehouse.read(PRICES).select(*PRICE_FIELDS.names, VERSION)


def run_stream_filing_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the filing updates into the stored filings, and return the table."""
    warehouse = run_stream_to_completion(
        spark, data_dir, stream_filings, "filing_updates"
    )
    return warehouse.read(FILINGS).select(*FILING_FIELDS.names, VERSION)


def run_stream_fact_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the fact updates into the stored facts, and return the table."""
    warehouse = run_stream_to_completion(spark, data_dir, stream_facts, "fact_updates")
    return warehouse.read(FACTS).select(*FACT_FIELDS.names, VERSION)


def run_stream_chart_ingest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the chart responses into an empty price table, and return it with its mean prices."""
    warehouse = Warehouse.scratch(spark, bucketed=True)
    charts = DataFolder(spark, data_dir).stream(CHART_FEED.table)
    stream_charts(warehouse, charts).awaitTermination()
    return warehouse.read(PRICES).drop(VERSION)


def run_stream_filing_bookmarks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the filing updates into the bookmarks, and return them."""
    return run_stream_to_completion(
        spark, data_dir, stream_bookmarks, "filing_updates"
    ).read(BOOKMARKS)


def run_stream_latest_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the fact updates into a table of current values, and return it."""
    return run_stream_to_completion(
        spark, data_dir, stream_latest_facts, "fact_updates"
    ).read(LATEST_FACTS)
