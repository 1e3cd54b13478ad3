"""Reorganization jobs: apply ticker renames, or partition a table by a different column."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from equilake.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    last_per_key,
    union_all,
)
from equilake.plans.bookmarks import anti_join_on_ticker
from equilake.schemas import FACTS, FILINGS, INPUT_SCHEMAS, PRICES, VERSION, TableSpec
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.warehouse import Warehouse

_MOVED_COUNT_TABLES = {
    "facts_moved": FACTS,
    "filings_moved": FILINGS,
    "prices_moved": PRICES,
}


def find_ticker_renames(warehouse: Warehouse, filing_updates: DataFrame) -> DataFrame:
    """Find (`old_ticker`, `new_ticker`) pairs from stored filings resent under an unknown ticker.

    `linking_filings` counts those filings. `applied` is true only for one-to-one pairs, so that
    two histories are never merged and one history is never assigned to two companies.
    """
    key_col = "accession_number"
    latest = last_per_key(
        filing_updates.select(key_col, "ticker", VERSION), [key_col], [VERSION]
    )
    known_tickers = union_all(
        *[
            warehouse.read(spec).select("ticker")
            for spec in _MOVED_COUNT_TABLES.values()
        ]
    )
    incoming = anti_join_on_ticker(latest, known_tickers).select(
        key_col, col("ticker").alias("new_ticker")
    )
    existing = (
        warehouse.read(FILINGS)
        .select(key_col, col("ticker").alias("old_ticker"))
        .distinct()
    )
    ticker_cols = ["old_ticker", "new_ticker"]
    pair_counts = (
        existing.join(incoming, key_col)
        .groupBy(*ticker_cols)
        .agg(count("*").alias("linking_filings"))
    )
    pairs = materialize(pair_counts)
    renames = pairs.withColumn("applied", lit(True))
    for ticker_col in ticker_cols:
        with_counts = null_safe_join(
            renames, pairs.groupBy(ticker_col).count(), [ticker_col]
        )
        renames = with_counts.withColumn("applied", expr("applied AND count = 1")).drop(
            "count"
        )
    return materialize(renames)


def apply_ticker_renames(warehouse: Warehouse, filing_updates: DataFrame) -> DataFrame:
    """Rename tickers in facts, filings and prices; return each pair with its updated row counts.

    The three tables are committed together, so an interrupted rename is either detected again on
    a rerun or completed the next time the warehouse is used.
    """
    report = find_ticker_renames(warehouse, filing_updates)
    renames = report.filter("applied").select(
        col("old_ticker").alias("ticker"), "new_ticker"
    )
    lookup = broadcast_if_small(renames)

    def rename_tickers(df: DataFrame) -> DataFrame:
        joined = null_safe_join(df, lookup, ["ticker"], "left")
        return joined.withColumn("ticker", coalesce("new_ticker", "ticker"))

    tables = {name: warehouse.table(spec) for name, spec in _MOVED_COUNT_TABLES.items()}
    warehouse.publish(
        *[table.stage_rewrite(renames, rename_tickers) for table in tables.values()]
    )
    for name, table in tables.items():
        renamed = table.read_tickers(renames.select(col("new_ticker").alias("ticker")))
        counts = renamed.groupBy(col("ticker").alias("new_ticker")).agg(
            count("*").alias(name)
        )
        report = null_safe_join(report, counts, ["new_ticker"], "left")
    return report.fillna(0, list(_MOVED_COUNT_TABLES))


def write_partitioned(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    mode: Literal["append", "overwrite"] = "append",
) -> DataFrame:
    """Write `df` to a table partitioned by `spec.partition_by`, and return the table."""
    table = warehouse.table(spec)
    writers = {"append": table.append, "overwrite": table.overwrite}
    if mode not in writers:
        raise ValueError(f"The mode is append or overwrite, not {mode}.")
    writers[mode](df)
    return table.read()


def run_apply_ticker_renames(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update the stored ticker of companies whose filings were resent under a new ticker."""
    data = DataFolder(spark, data_dir)
    return apply_ticker_renames(
        Warehouse.scratch(spark, archive=data), data.read("filing_updates")
    )


def run_partition_table_by_key(
    spark: SparkSession,
    data_dir: DataDir,
    table: str = FILINGS.name,
    column: str = "form",
    mode: Literal["append", "overwrite"] = "append",
) -> DataFrame:
    """Write a table partitioned by the given column, and read it back unchanged."""
    spec = TableSpec(f"{table}_by_{column}", INPUT_SCHEMAS[table], partition_by=column)
    df = DataFolder(spark, data_dir).read(table)
    return write_partitioned(Warehouse.scratch(spark), spec, df, mode)
