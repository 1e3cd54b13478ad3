"""Merge jobs: upsert new and corrected rows into the facts, filings and prices tables.

Updates contain their table's source fields and usually an `update_id`. The highest id per key wins,
even across calls, so batches can safely be replayed or merged out of order. Nothing is deleted.
"""

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from equilake.operators.columns import as_frame, conform
from equilake.operators.upsert import deduplicate_updates
from equilake.quality.holdings import (
    summarize_holdings,
    joined_row_counts,
    aggregate_tables,
)
from equilake.schemas import (
    FACT_FIELDS,
    FACTS,
    FILING_FIELDS,
    FILINGS,
    PRICE_FIELDS,
    PRICE_MEAN_FIELDS,
    PRICES,
    VERSION,
    VERSIONS,
    TableSpec,
    columns,
)
from equilake.session import materialize_large
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import (
    price_quarter,
    with_fact_columns,
    with_filing_columns,
    with_price_means,
)
from equilake.sources.table import GroupDerivation
from equilake.sources.warehouse import Warehouse

UPDATE_FEEDS = ("fact_updates", "filing_updates", "price_updates")

Updates = DataFrame | pd.DataFrame
Merge = Callable[[Warehouse, Updates], None]


def merge_filings(warehouse: Warehouse, updates: Updates) -> None:
    """Upsert by accession number. A filing resent under a new ticker is reassigned to it."""
    batch = _prepare_update_batch(warehouse, updates, FILING_FIELDS, FILINGS)
    warehouse.table(FILINGS).upsert(with_filing_columns(batch))


def merge_facts(warehouse: Warehouse, updates: Updates) -> None:
    """Upsert by ticker, filing, concept and period. A filing's other facts are left unchanged."""
    batch = _prepare_update_batch(warehouse, updates, FACT_FIELDS, FACTS)
    warehouse.table(FACTS).upsert(with_fact_columns(batch))


def merge_prices(warehouse: Warehouse, updates: Updates) -> None:
    """Upsert by ticker and day, changing only the rows whose keys are in the batch.

    Sets the price and a quarterly mean computed from the batch alone. The monthly mean is not
    updated, and is null for inserted rows. Use `refresh_prices` to keep all means up to date.
    """
    batch = with_price_means(
        materialize_large(
            _prepare_update_batch(warehouse, updates, PRICE_FIELDS, PRICES)
        )
    )
    warehouse.table(PRICES).upsert(batch.drop("month_mean_adj_close"))


def refresh_prices(warehouse: Warehouse, updates: Updates) -> None:
    """Upsert by ticker and day, and recompute the means of the quarters in which a row changed."""
    batch = _prepare_update_batch(warehouse, updates, PRICE_FIELDS, PRICES)
    warehouse.table(PRICES).upsert(batch, renewal=price_means_refresh())


def price_means_refresh() -> GroupDerivation:
    """Return the derivation that recomputes quarterly and monthly price means during an upsert."""
    group_keys = {"_ticker": col("ticker"), "_quarter": price_quarter()}
    return GroupDerivation(
        PRICE_MEAN_FIELDS.names, group_keys, partial(with_price_means, eager=True)
    )


def update_warehouse(
    warehouse: Warehouse,
    fact_updates: Updates,
    filing_updates: Updates,
    price_updates: Updates,
) -> None:
    """Merge all three feeds and recompute the affected price means. Safe to rerun on failure."""
    merge_filings(warehouse, filing_updates)
    merge_facts(warehouse, fact_updates)
    refresh_prices(warehouse, price_updates)


def _prepare_update_batch(
    warehouse: Warehouse, updates: Updates, fields: StructType, spec: TableSpec
) -> DataFrame:
    schema = columns(fields, update_id="long") if VERSION in updates.columns else fields
    conformed = conform(as_frame(warehouse.spark, updates, schema), schema)
    return deduplicate_updates(conformed, spec.key, VERSION)


def _store_and_merge(
    data: DataFolder,
    spec: TableSpec,
    merge_fn: Merge,
    feed: str,
    bucketed: bool = False,
) -> DataFrame:
    warehouse = Warehouse.scratch(data.spark, archive=data, bucketed=bucketed)
    warehouse.table(spec).adopt_archive()
    merge_fn(warehouse, data.read(feed))
    output_cols = [name for name in spec.schema.names if name not in VERSIONS]
    return warehouse.table(spec).read_columns(output_cols)


def run_merge_filings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the filing updates into the stored filings, and return the table."""
    data = DataFolder(spark, data_dir)
    return _store_and_merge(data, FILINGS, merge_filings, "filing_updates").drop("cik")


def run_merge_company_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the fact updates into the stored facts, and return the table."""
    return _store_and_merge(
        DataFolder(spark, data_dir), FACTS, merge_facts, "fact_updates"
    )


def run_merge_stock_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the price updates without recomputing monthly means, and return the table."""
    return _store_and_merge(
        DataFolder(spark, data_dir), PRICES, merge_prices, "price_updates"
    )


def run_refresh_prices_and_means(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the price updates, bring all period means up to date, and return the table."""
    data = DataFolder(spark, data_dir)
    return _store_and_merge(
        data, PRICES, refresh_prices, "price_updates", bucketed=True
    )


def run_update_warehouse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge all three feeds into one warehouse, and return a summary of its contents by ticker."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive=data, bucketed=True)
    update_warehouse(warehouse, *map(data.read, UPDATE_FEEDS))
    for spec in (FACTS, FILINGS, PRICES):
        warehouse.table(spec).adopt_archive()
    reopened = Warehouse.open(spark, warehouse.root)
    aggregates = aggregate_tables(reopened)
    report = summarize_holdings(aggregates).join(
        joined_row_counts(aggregates), "ticker", "left"
    )
    return materialize_large(report.fillna({"joined_rows": 0}))
