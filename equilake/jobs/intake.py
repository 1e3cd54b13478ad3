"""Shared load and refresh logic: select each ticker's response and log the outcome."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, current_timestamp, lit, when

from equilake.operators.keyed import is_small, null_safe_join, union_all
from equilake.plans.bookmarks import distinct_tickers
from equilake.plans.fetches import FILING_BATCH_SIZE
from equilake.schemas import TableSpec, columns
from equilake.session import input_bytes, materialize
from equilake.sources.data_folder import DataFolder
from equilake.sources.responses import (
    Feed,
    get_latest_valid_response_ids,
    validate_responses,
)

# `outcome` is 'used' for the response a ticker was loaded from, the rejection reason for an
# invalid response, and 'no_usable_response' or 'not_in_directory' for a skipped ticker.
LOAD_LOG = TableSpec(
    "load_log",
    columns(
        logged_at="timestamp",
        feed="string",
        ticker="string",
        response_id="long",
        outcome="string",
    ),
)
OUTCOME_USED = "used"

# Cap the task count so scheduling overhead does not dominate. Past the cap, batches grow instead.
_MAX_TASKS = 50_000
# Compressed size, roughly 10 MB of JSON. Below this, task startup overhead dominates.
_LANDED_BYTES_PER_TASK = 512 << 10


@dataclass(frozen=True)
class Intake:
    """One feed's responses for a set of tickers.

    `picks` has one row per ticker, with the selected `response_id` (or null) and any other columns
    from the input tickers. `failures` holds the invalid responses for those tickers.
    """

    feed: Feed
    responses: DataFrame
    picks: DataFrame
    failures: DataFrame
    by: str

    @classmethod
    def of(
        cls,
        landing: DataFolder,
        feed: Feed,
        tickers: DataFrame | None = None,
        by: str = "ticker",
    ) -> "Intake":
        """Select the latest valid response for each of `tickers` (default: all fetched tickers).

        `by` is the join key between tickers and responses: either `ticker` or `cik`.
        """
        responses = landing.read(feed.table)
        candidates = responses
        if tickers is not None:
            tickers = materialize(tickers)
            # For a large ticker list, validating all responses is cheaper than shuffling payloads.
            if is_small(tickers):
                candidates = responses.join(broadcast(tickers), by, "left_semi")
        validated = materialize(
            validate_responses(candidates, feed).select(by, "response_id", "reason")
        )
        failures = validated.filter(col("reason").isNotNull())
        selected = get_latest_valid_response_ids(validated, by)
        if tickers is not None:
            selected = null_safe_join(tickers, selected, [by], "left")
            failures = failures.join(tickers, by)
        return cls(feed, responses, materialize(selected), failures, by)

    @property
    def usable(self) -> DataFrame:
        return self.picks.filter(col("response_id").isNotNull())

    @cached_property
    def usable_count(self) -> int:
        return self.usable.count()

    def limited_to(self, tickers: DataFrame) -> "Intake":
        """Return a copy with valid responses filtered to `tickers`. Failures are still logged."""
        skipped = self.picks.filter(col("response_id").isNull())
        selected = self.usable.join(distinct_tickers(tickers), "ticker", "left_semi")
        return replace(self, picks=materialize(selected.unionByName(skipped)))

    def payloads(self, batch_size: int | None = FILING_BATCH_SIZE) -> DataFrame:
        """Return the selected valid responses with their `payload`, partitioned into batches.

        Each task gets up to about `batch_size` tickers. If `batch_size` is None, it is estimated
        from the average response size, so smaller responses give larger batches.
        """
        if batch_size is None:
            batch_size = self._fitting_batch_size()
        if batch_size < 1:
            raise ValueError("The batch size must be at least 1.")
        num_batches = min(math.ceil(self.usable_count / batch_size), _MAX_TASKS)
        num_partitions = max(
            num_batches, self.picks.sparkSession.sparkContext.defaultParallelism
        )
        missing_cols = [
            name for name in self.responses.columns if name not in self.picks.columns
        ]
        responses = self.responses.select("response_id", *missing_cols)
        can_broadcast = is_small(self.usable)
        selected = self.usable.hint("broadcast" if can_broadcast else "merge")
        # A response ID identifies one ticker, unless tickers share responses through their CIK.
        partition_key = "response_id" if self.by == "ticker" else "ticker"
        if partition_key == "response_id" and not can_broadcast:
            # Repartition first so that the join and the batching share one payload shuffle.
            return responses.repartition(num_partitions, partition_key).join(
                selected, partition_key
            )
        return responses.join(selected, "response_id").repartition(
            num_partitions, partition_key
        )

    def log_entries(self) -> DataFrame:
        outcome = when(col("response_id").isNotNull(), OUTCOME_USED)
        if "cik" in self.picks.columns:
            outcome = outcome.when(col("cik").isNull(), "not_in_directory")
        entries = union_all(
            self.picks.withColumn("outcome", outcome.otherwise("no_usable_response")),
            self.failures.withColumnRenamed("reason", "outcome"),
        )
        audit_cols = {"logged_at": current_timestamp(), "feed": lit(self.feed.name)}
        return entries.withColumns(audit_cols).select(*LOAD_LOG.schema.names)

    def _fitting_batch_size(self) -> int:
        num_bytes = input_bytes(self.responses)
        batch_size = (
            _LANDED_BYTES_PER_TASK * self.responses.count() // num_bytes
            if num_bytes
            else 0
        )
        return max(batch_size, FILING_BATCH_SIZE)
