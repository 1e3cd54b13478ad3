"""Streaming monitors for the feeds: alerts, feed lag, and joins of new facts to their filings.

Each `stream_*` function starts a query and returns it. With a trigger interval `every` (such as
"1 minute") the query keeps running; without one, it stops after processing the available data.
Results do not depend on arrival order, batch size or restarts.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from equilake.analytics.closes import daily_closes, ticker_date_window, valid_quotes
from equilake.analytics.periods import (
    PERIOD,
    PERIOD_FIELDS,
    VERSION_ORDER_COLUMNS,
    current_values,
    valid_facts,
)
from equilake.functions.dates import SECONDS_PER_DAY, epoch_seconds, parse_utc_timestamp
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    last_per_key,
    measure_size_bytes,
    union_all,
    filter_to_batch_range,
)
from equilake.schemas import FACTS, PRICES, TableSpec, columns
from equilake.session import (
    bounded_tasks,
    broadcast_threshold,
    materialize,
    shuffle_partitions,
)
from equilake.sources.derived import document_link
from equilake.sources.warehouse import Warehouse
from equilake.streaming.runner import (
    run_stream_to_completion,
    start_file_sink,
    start_foreach_batch_sink,
    get_or_init_state_parameter,
    deduplicate_updates,
)

RESTATEMENT_BASELINE = TableSpec(
    "restatement_baseline",
    columns(
        PERIOD_FIELDS,
        stored_filed="date",
        stored_accession="string",
        stored_val="double",
    ),
    partition_by="ticker",
)
RESTATEMENT_ALERTS = TableSpec(
    "restatement_alerts",
    columns(
        columns(update_id="long"),
        PERIOD_FIELDS,
        accession_number="string",
        val="double",
        stored_accession="string",
        stored_val="double",
    ),
)
LINKED_FACTS = TableSpec(
    "linked_facts",
    columns(
        fact_update_id="long",
        filing_update_id="long",
        ticker="string",
        accession_number="string",
        fin_type="string",
        end_date="string",
        val="double",
        file_url="string",
    ),
)
FILING_LAG = TableSpec(
    "filing_lag",
    columns(
        fetch_day="date",
        form="string",
        update_count="long",
        late_count="long",
        max_lag_seconds="long",
    ),
    key=("fetch_day", "form"),
)
_CLOSE_FIELDS = columns(ticker="string", trade_date="date", close_price="double")
BASELINE_CLOSES = TableSpec("baseline_closes", _CLOSE_FIELDS, partition_by="ticker")
STREAMED_CLOSES = TableSpec(
    "streamed_closes",
    columns(_CLOSE_FIELDS, update_id="long"),
    key=("ticker", "trade_date"),
    partition_by="ticker",
)
PRICE_MOVE_ALERTS = TableSpec(
    "price_move_alerts",
    columns(
        _CLOSE_FIELDS,
        previous_date="date",
        previous_close="double",
        price_move="double",
    ),
    partition_by="ticker",
)

_JOIN_WINDOW = timedelta(hours=48)
# A close triggers an alert when its ratio to the previous close is outside these bounds.
_NORMAL_PRICE_RATIO_BOUNDS = (0.9, 1.1)
# Approximate ratio of in-memory size to on-disk size. Tasks are sized by on-disk bytes.
_COMPRESSION = 16


def stream_restatement_alerts(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each incoming fact that changes a period's stored value to `restatement_alerts`.

    Stored values are snapshotted to `restatement_baseline` on the first start, and each batch reads
    only the partitions for its tickers. Facts filed before the stored value are stale and ignored.
    """
    baseline = warehouse.table(RESTATEMENT_BASELINE)
    alerts = warehouse.table(RESTATEMENT_ALERTS)
    if not baseline.exists():
        stored = current_values(valid_facts(warehouse.read(FACTS)))
        baseline.overwrite(
            stored.select(*PERIOD, *VERSION_ORDER_COLUMNS).toDF(
                *baseline.spec.schema.names
            )
        )

    def append_alerts(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df)
        baseline_df = baseline.read_folders_of(incoming_df)
        batch_bytes = measure_size_bytes(incoming_df)
        if batch_bytes <= broadcast_threshold(incoming_df.sparkSession):
            joined_df = null_safe_join(baseline_df, broadcast(incoming_df), PERIOD)
        else:
            # Prefilter so that only periods that may match the batch are shuffled and sorted.
            candidates_df = KeyFilter.of(incoming_df, PERIOD).possible(baseline_df)
            joined_df = null_safe_join(candidates_df, incoming_df.hint("merge"), PERIOD)
        new_alerts = (
            joined_df.filter(col("filed") >= col("stored_filed"))
            .filter(col("val") != col("stored_val"))
            .distinct()
            .join(
                filter_to_batch_range(alerts.read(), incoming_df, "update_id"),
                "update_id",
                "left_anti",
            )
        )
        with bounded_tasks(new_alerts, batch_bytes // _COMPRESSION):
            alerts.append(new_alerts)

    facts = valid_facts(updates).select("update_id", *PERIOD, *VERSION_ORDER_COLUMNS)
    return start_foreach_batch_sink(
        warehouse, RESTATEMENT_ALERTS, facts, append_alerts, every
    )


def stream_facts_with_filings(
    warehouse: Warehouse,
    fact_updates: DataFrame,
    filing_updates: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join each fact to every version of its filing fetched within 48 hours, into `linked_facts`.

    Adaptive query execution doesn't apply to stream-stream joins, so the join key is salted
    manually: a filing's facts are spread across the salts and the filing is replicated to each.
    More salts reduce skew from hot filings but store more copies of every filing in state; scaling
    with the square root of the partition count balances the two.
    """
    initial_num_salts = math.ceil(2 * math.sqrt(shuffle_partitions(warehouse.spark)))
    num_salts = get_or_init_state_parameter(
        warehouse, LINKED_FACTS, "salts", initial_num_salts
    )
    join_keys = ["ticker", "accession_number"]
    metadata_columns = ["update_id", "fetched_at"]

    def prepare_join_side(updates: DataFrame, prefix: str) -> DataFrame:
        renames = {column: f"{prefix}_{column}" for column in metadata_columns}
        return deduplicate_updates(updates).withColumnsRenamed(renames)

    facts = prepare_join_side(
        fact_updates.select(
            *metadata_columns, *join_keys, "fin_type", "end_date", "val"
        ),
        "fact",
    )
    filings = prepare_join_side(
        filing_updates.select(
            *metadata_columns, *join_keys, document_link().alias("file_url")
        ),
        "filing",
    )
    joined_df = facts.withColumn(
        "salt", pmod(F.hash("fact_update_id"), lit(num_salts))
    ).join(
        filings.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1)))),
        [*join_keys, "salt"],
    )
    filing_fetched_at = col("filing_fetched_at")
    window = lit(_JOIN_WINDOW)
    joined_df = joined_df.filter(
        col("fact_fetched_at").between(
            filing_fetched_at - window, filing_fetched_at + window
        )
    )
    return start_file_sink(warehouse, LINKED_FACTS, joined_df, every)


def stream_filing_lag(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain update counts and maximum lag since acceptance in `filing_lag`, by day and form.

    An update is late if it was fetched over a day after the regulator accepted the filing.
    """
    accepted_at = parse_utc_timestamp(col("acceptance_date_time"))
    lag_seconds = epoch_seconds(col("fetched_at")) - epoch_seconds(accepted_at)
    lags = updates.select("update_id", "fetched_at", "form", lag_seconds.alias("lag"))
    daily_stats = (
        deduplicate_updates(lags)
        .groupBy(col("fetched_at").cast("date").alias("fetch_day"), "form")
        .agg(
            count("*").alias("update_count"),
            count_if(col("lag") > SECONDS_PER_DAY).alias("late_count"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    upsert_batch = partial(warehouse.table(FILING_LAG).upsert, version="update_count")
    return start_foreach_batch_sink(
        warehouse, FILING_LAG, daily_stats, upsert_batch, every
    )


def price_moves(closes: DataFrame) -> DataFrame:
    """Return the updated closes that differ from the ticker's previous close by more than 10%."""
    lower_bound, upper_bound = (
        ratio * col("previous_close") for ratio in _NORMAL_PRICE_RATIO_BOUNDS
    )
    lag_columns = {
        "previous_date": lag("trade_date").over(ticker_date_window()),
        "previous_close": lag("close_price").over(ticker_date_window()),
    }
    return (
        closes.withColumns(lag_columns)
        .filter(
            col("update_id").isNotNull()
            & ~col("close_price").between(lower_bound, upper_bound)
        )
        .withColumn("price_move", col("close_price") / col("previous_close") - 1)
        .drop("update_id")
    )


def stream_price_move_alerts(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the large daily moves among the streamed prices in `price_move_alerts`.

    Stored closes are snapshotted to `baseline_closes` on the first start, and `streamed_closes`
    overrides them. A corrected or late close also changes the next day's move, so each batch
    recomputes all alerts for its tickers, which can insert, update or delete alerts.
    """
    baseline = warehouse.table(BASELINE_CLOSES)
    streamed = warehouse.table(STREAMED_CLOSES)
    alerts = warehouse.table(PRICE_MOVE_ALERTS)
    if not baseline.exists():
        baseline.overwrite(daily_closes(warehouse.read(PRICES)))

    def get_latest_closes(quotes: DataFrame) -> DataFrame:
        return last_per_key(quotes, STREAMED_CLOSES.key, ["update_id"])

    def recompute_alerts(batch_df: DataFrame) -> None:
        streamed.upsert(get_latest_closes(batch_df))
        tickers = materialize(batch_df.select("ticker").distinct())
        all_closes = union_all(
            baseline.read_tickers(tickers), streamed.read_tickers(tickers)
        )
        # With at most two rows a day, one shuffle by ticker serves deduplication and the window.
        new_alerts = price_moves(get_latest_closes(all_closes.repartition("ticker")))
        alerts.rewrite(
            tickers,
            lambda existing_df: existing_df.join(
                tickers, "ticker", "left_anti"
            ).unionByName(new_alerts),
        )

    quotes = valid_quotes(updates).withColumnRenamed("adj_close", "close_price")
    stream_df = quotes.select(*STREAMED_CLOSES.schema.names)
    return start_foreach_batch_sink(
        warehouse, PRICE_MOVE_ALERTS, stream_df, recompute_alerts, every
    )


def run_stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed fact updates with the stored facts, and return the restatement alerts."""
    warehouse = run_stream_to_completion(
        spark, data_dir, stream_restatement_alerts, "fact_updates"
    )
    return warehouse.read(RESTATEMENT_ALERTS)


def run_stream_facts_with_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact and filing streams, and return the facts with their filing URLs."""
    feeds = ("fact_updates", "filing_updates")
    return run_stream_to_completion(
        spark, data_dir, stream_facts_with_filings, *feeds
    ).read(LINKED_FACTS)


def run_stream_filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the filing updates, and return their daily counts and lags by form."""
    return run_stream_to_completion(
        spark, data_dir, stream_filing_lag, "filing_updates"
    ).read(FILING_LAG)


def run_stream_price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price updates, and return the moves over 10% that remain after corrections."""
    warehouse = run_stream_to_completion(
        spark, data_dir, stream_price_move_alerts, "price_updates"
    )
    return warehouse.read(PRICE_MOVE_ALERTS)
