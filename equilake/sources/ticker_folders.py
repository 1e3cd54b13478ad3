"""Read and write ticker-partitioned Parquet directories on a mounted filesystem.

On such filesystems, Hadoop without its native library spawns a process to set permissions on every
directory and file. That costs far more than writing a ticker's rows, so tasks write with Arrow.
Spark's reader likewise spends more time listing and opening these small files than reading them.
"""

import itertools
import os
import sys
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equilake.session import bounded_tasks
from equilake.sources.layout import HIVE_DEFAULT_PARTITION, PARTITION_PATH_ESCAPES

# Column holding the URI-encoded relative path of each row's source file.
FILE_COLUMN = "_file"

# Below this size, dictionary encoding doubles the write time and saves almost no space.
_MIN_DICTIONARY_BYTES = 64 << 10
_READ_BYTES_PER_TASK = 16 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 8 << 10
_BATCH_ROWS, _BATCH_BYTES = 4096, 1 << 20
# Each file adds overhead to every later scan, so a shuffle that saves a third of them pays off.
_MAX_RUNS_PER_TICKER = 1.5


def is_clustered_by_ticker(df: DataFrame) -> bool:
    """Return whether rows are already clustered by ticker, so a shuffle would save few files."""

    def find_ticker_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ticker that differs from the previous row's within the task."""
        last_ticker = []
        for batch in batches:
            tickers = pa.concat_arrays([*last_ticker, batch["ticker"]])
            yield pa.record_batch({"ticker": pc.run_end_encode(tickers).values[1:]})
            last_ticker = [tickers[-1:]]

    run_counts = (
        df.select("ticker")
        .mapInArrow(find_ticker_changes, "ticker string")
        .groupBy("ticker")
        .count()
    )
    with bounded_tasks(df):
        (runs_per_ticker,) = run_counts.agg(avg("count")).first()
    return (runs_per_ticker or 0) <= _MAX_RUNS_PER_TICKER


def write_ticker_partitions(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Write `df` to the new directory `path` with the same layout as `partitionBy("ticker")`.

    Each consecutive run of a ticker starts a new file. Each task attempt writes to its own staging
    directory next to `path`, and only attempts that Spark accepted are moved into place, so
    retries do not create duplicates.
    """
    max_rows = rows_per_file if rows_per_file > 0 else sys.maxsize

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, pa.RecordBatch]]:
        """Split batches at ticker and file boundaries, yielding (ticker, file index, chunk)."""
        previous_ticker, row_count = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch["ticker"])
            data = batch.drop_columns(["ticker"])
            start = 0
            for ticker, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if ticker != previous_ticker:
                    previous_ticker, row_count = ticker, 0
                while start < end:
                    length = min(end - start, max_rows - row_count % max_rows)
                    yield ticker, row_count // max_rows, data.slice(start, length)
                    start = start + length
                    row_count = row_count + length

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, file_number = uuid.uuid4().hex, 0
        chunks_by_file = itertools.groupby(
            split_batches(batches), lambda item: item[:2]
        )
        for file_number, (_, chunks) in enumerate(chunks_by_file, 1):
            # The first two chunks either cover the whole file or include a full batch of it.
            head = list(itertools.islice(chunks, 2))
            ticker, _, first_chunk = head[0]
            is_large = (
                sum(chunk.nbytes for _, _, chunk in head) >= _MIN_DICTIONARY_BYTES
            )
            options = {"store_schema": False, "use_dictionary": is_large}
            partition_value = (
                ticker.translate(PARTITION_PATH_ESCAPES) or HIVE_DEFAULT_PARTITION
            )
            os.makedirs(
                partition_dir := f"{path}-attempts/{attempt_id}/ticker={partition_value}",
                exist_ok=True,
            )
            with (
                pa.OSFile(
                    f"{partition_dir}/part-{attempt_id}-{file_number}.parquet", "wb"
                ) as file,
                pq.ParquetWriter(file, first_chunk.schema, **options) as writer,
            ):
                for _, _, chunk in itertools.chain(head, chunks):
                    writer.write_batch(chunk)
        if file_number:
            yield pa.record_batch({"attempt": [attempt_id]})

    os.makedirs(path)
    for (attempt_id,) in df.mapInArrow(write_files, "attempt string").collect():
        _merge_directories(f"{path}-attempts/{attempt_id}", path)


def read_ticker_files(
    spark: SparkSession, path: str, file_sizes: Mapping[str, int], schema: StructType
) -> DataFrame:
    """Read the columns in `schema` from the files in `file_sizes`, which are relative to `path`.

    `schema` may include `FILE_COLUMN`. Tasks are balanced by bytes, so a large ticker's files are
    spread across several tasks. Columns missing from a file are filled with nulls.
    """
    file_groups = _assign_files_to_tasks(
        file_sizes, spark.sparkContext.defaultParallelism
    )
    arrow_schema = to_arrow_schema(schema)
    column_types = list(zip(arrow_schema.names, arrow_schema.types))

    def read_file(name: str) -> Iterator[pa.RecordBatch]:
        partition = name.partition("/")[0].removeprefix("ticker=")
        path_values = {
            "ticker": "" if partition == HIVE_DEFAULT_PARTITION else unquote(partition),
            FILE_COLUMN: quote(name),
        }
        data_columns = [
            column for column, _ in column_types if column not in path_values
        ]
        with pa.OSFile(f"{path}/{name}") as file:
            reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for batch in reader.iter_batches(
                _BATCH_ROWS, columns=data_columns, use_threads=False
            ):
                arrays = dict(zip(batch.schema.names, batch.columns))
                for column, dtype in column_types:
                    if column not in arrays:
                        arrays[column] = pa.repeat(
                            pa.scalar(path_values.get(column), dtype), len(batch)
                        )
                yield pa.record_batch(
                    [arrays[column] for column, _ in column_types], schema=arrow_schema
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [group for batch in batches for group in batch["value"].to_pylist()]
        file_names = [name for group in groups for name in group.split("\0")]
        buffer, buffer_bytes = [], 0
        for file_batch in itertools.chain.from_iterable(map(read_file, file_names)):
            buffer.append(file_batch)
            buffer_bytes += file_batch.get_total_buffer_size()
            if buffer_bytes >= _BATCH_BYTES:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffer_bytes = [], 0
        yield from buffer

    # Use an RDD, for which Spark has no size estimate. Otherwise it would estimate the result's
    # size from the file names and broadcast it.
    file_groups_rdd = spark.sparkContext.parallelize(file_groups, len(file_groups) or 1)
    return spark.createDataFrame(file_groups_rdd, "string").mapInArrow(
        read_files, schema
    )


def _assign_files_to_tasks(file_sizes: Mapping[str, int], num_cores: int) -> list[str]:
    """Return each task's file names as one NUL-delimited string, which is cheap to serialize."""
    costs = [size + _OPEN_COST_BYTES for size in file_sizes.values()]
    total_cost = sum(costs)
    num_tasks = num_cores * (1 + total_cost // (num_cores * _READ_BYTES_PER_TASK))
    file_offsets = zip(file_sizes, itertools.accumulate(costs, initial=0))
    file_groups = itertools.groupby(
        file_offsets, lambda item: item[1] * num_tasks // total_cost
    )
    return ["\0".join(name for name, _ in group) for _, group in file_groups]


def _merge_directories(source: str, target: str) -> None:
    for name in os.listdir(source):
        if os.path.isdir(f"{target}/{name}"):
            _merge_directories(f"{source}/{name}", f"{target}/{name}")
        else:
            os.rename(f"{source}/{name}", f"{target}/{name}")
