"""Shared streaming utilities: checkpoints, triggers and deduplication."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from equilake.operators.columns import conform
from equilake.schemas import TableSpec
from equilake.session import default_settings, shuffle_partitions
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.files import Files
from equilake.sources.warehouse import Warehouse

# RocksDB keeps state on disk, not on the heap; changelog checkpoints upload only a batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by `update_id`.

    Updates can arrive arbitrarily late, so all ids stay in state and no update is dropped as late.
    Streaming deduplication has no partial aggregation, so each task drops local duplicates before
    the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def get_or_init_state_parameter(
    warehouse: Warehouse, table: TableSpec, name: str, initial_value: int
) -> int:
    """Return a parameter the stream's state depends on, fixed at `initial_value` on first start."""
    files = Files(warehouse.spark, warehouse.root)
    path = f"{_checkpoint_path(warehouse, table)}.{name}"
    if not files.exists(path):
        files.write_text(temp_path := f"{path}.{uuid.uuid4().hex}", str(initial_value))
        files.move(temp_path, path)
    return int(files.read_text(path))


def start_foreach_batch_sink(
    warehouse: Warehouse,
    table: TableSpec,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or changed rows.

    A restart can replay the last batch, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _start_query(writer, warehouse, table, every)


def start_file_sink(
    warehouse: Warehouse, table: TableSpec, stream_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Append the stream's rows to the table's directory exactly once, using Spark's file sink."""
    writer = conform(stream_df, table.schema).writeStream.format("parquet")
    return _start_query(
        writer.option("path", warehouse.table(table).path), warehouse, table, every
    )


def run_stream_to_completion(
    spark: SparkSession,
    data_dir: DataDir,
    start_stream: Callable[..., StreamingQuery],
    *feeds: str,
) -> Warehouse:
    """Stream all available files of `feeds` into a new scratch warehouse, and return it."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive=data_folder, bucketed=True)
    start_stream(warehouse, *map(data_folder.stream, feeds)).awaitTermination()
    return warehouse


def _checkpoint_path(warehouse: Warehouse, table: TableSpec) -> str:
    return f"{warehouse.root}/_checkpoints/{table.name}"


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: TableSpec, every: str | None
) -> StreamingQuery:
    """Start the query with the trigger interval `every`, or with `availableNow` if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = _checkpoint_path(warehouse, table)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(warehouse.spark))
    }
    with default_settings(warehouse.spark, _STATE_SETTINGS | shuffle_settings):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
