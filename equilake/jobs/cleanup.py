"""Maintenance jobs that quarantine invalid responses and deduplicate repeated appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit
from pyspark.sql.types import StructType

from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import null_safe_join, union_all, filter_to_batch_range
from equilake.schemas import (
    FACT_FIELDS,
    FACTS,
    FILING_FIELDS,
    FILINGS,
    PRICE_FIELDS,
    PRICES,
    VERSIONS,
    TableSpec,
    columns,
)
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import DERIVATIONS
from equilake.sources.responses import FEEDS, validate_responses
from equilake.sources.warehouse import Warehouse

RESPONSE_QUARANTINE = TableSpec(
    "response_quarantine",
    columns(
        feed="string",
        response_id="long",
        ticker="string",
        fetched_at="timestamp_ntz",
        http_status="integer",
        reason="string",
        payload="string",
    ),
    key=("feed", "response_id"),
)


def quarantine(warehouse: Warehouse, validated: DataFrame) -> None:
    """Append invalid responses and their payloads to quarantine, skipping any already there."""
    table = warehouse.table(RESPONSE_QUARANTINE)
    rejected = materialize(validated).filter(col("reason").isNotNull())
    existing = filter_to_batch_range(table.read(), rejected, "response_id")
    table.append(
        rejected.join(existing, list(table.spec.key), "left_anti").hint("rebalance")
    )


def quarantine_invalid_responses(
    warehouse: Warehouse, landing: DataFolder
) -> DataFrame:
    """Quarantine and return the invalid responses from all three feeds.

    `needs_refetch` is true when the ticker has no valid response in that feed.
    """
    validated = materialize(
        union_all(*[validate_responses(landing.read(f.table), f) for f in FEEDS])
    )
    quarantine(warehouse, validated)
    is_rejected = col("reason").isNotNull()
    refetch_flags = validated.groupBy("feed", "ticker").agg(
        bool_and(is_rejected).alias("needs_refetch")
    )
    return null_safe_join(
        validated.filter(is_rejected), refetch_flags, ["feed", "ticker"]
    ).select("feed", "response_id", "ticker", "http_status", "reason", "needs_refetch")


def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate and rewrite facts, filings and prices, returning counts by table and ticker.

    Rows are duplicates if all their source fields match. Derived columns are recomputed because
    duplicates bias the price averages. Rows with the same key but different values need manual
    resolution: all are retained, and `conflicting_keys` counts the affected keys.
    """
    return union_all(
        _compact_table(warehouse, FACTS, FACT_FIELDS),
        _compact_table(warehouse, FILINGS, FILING_FIELDS),
        _compact_table(warehouse, PRICES, PRICE_FIELDS),
    )


def _compact_table(
    warehouse: Warehouse, spec: TableSpec, source_schema: StructType
) -> DataFrame:
    table = warehouse.table(spec)
    existing = table.read()
    counts_before = materialize(
        existing.groupBy("ticker").agg(count("*").alias("rows_before"))
    )
    key_cols = ["ticker", *[name for name in spec.key if name != "ticker"]]
    # Only rows with a repeated key can be duplicates or conflicts, so the rest skip the shuffle.
    duplicate_filter = KeyFilter.of_repeats(existing, key_cols)
    version_aggs = [
        F.max(name).alias(name) for name in VERSIONS if name in existing.columns
    ]
    deduped = (
        duplicate_filter.possible(existing)
        .groupBy(*source_schema.names)
        .agg(*version_aggs)
    )
    unique_rows = union_all(
        deduped, duplicate_filter.ruled_out(existing).select(*deduped.columns)
    )
    table.overwrite(DERIVATIONS[spec.name](unique_rows))
    compacted = table.read()
    counts_after = compacted.groupBy("ticker").agg(count("*").alias("rows_after"))
    conflict_counts = (
        duplicate_filter.possible(compacted)
        .groupBy(*key_cols)
        .count()
        .groupBy("ticker")
        .agg(count_if(col("count") > 1).alias("conflicting_keys"))
    )
    report = counts_before.join(counts_after, "ticker").join(
        conflict_counts, "ticker", "left"
    )
    return report.fillna({"conflicting_keys": 0}).select(
        lit(spec.name).alias("table_name"), "*"
    )


def run_rejected_responses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine invalid responses and report which tickers need to be refetched."""
    return quarantine_invalid_responses(
        Warehouse.scratch(spark), DataFolder(spark, data_dir)
    )


def run_compact_repeated_appends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate the warehouse tables and report before/after row counts and key conflicts."""
    return compact(
        Warehouse.scratch(spark, archive=DataFolder(spark, data_dir), bucketed=True)
    )
