"""Helpers for reading a corpus and processing its texts with minimal data movement."""

import math
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    create_map,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equilake.llm.arrays import split_by_bytes
from equilake.operators.keyed import measure_size_bytes
from equilake.session import broadcast_threshold, materialize, shuffle_partitions

ArrayFunction = Callable[[pa.Array], pa.Array]
Row = dict[str, Any]

# A broadcast of this size is cheap compared with shuffling all the texts.
LOOKUP_BROADCAST_BYTES = 16 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
# Per-row overhead, so that a byte limit also bounds the row count.
_ROW_BYTES = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned, as it may be one row group."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) == 1 and docs.rdd.getNumPartitions() <= parallelism:
        return docs.repartition(parallelism, "doc_id")
    return docs


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's own columns."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_hash() -> Column:
    """Hash `doc_id` and `text`, to distinguish rows with duplicate or null ids by their text."""
    return xxhash64(col("doc_id").cast("long"), sanitize_text()).alias("row_hash")


def text_bytes(docs: DataFrame) -> int:
    return docs.select(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in `fold`, by the CRC-32 of its id string modulo `folds`."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session has its own limit.

    The setting is not restored, because the DataFrames that need it are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def release_memory() -> None:
    """Return unused memory to the OS, so Spark's idle Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_udf(
    spark: SparkSession,
    func: ArrayFunction,
    return_type: str,
    piece_bytes: int = 8 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to about `piece_bytes` of strings at a time.

    Spark broadcasts the function's closure, such as a model, and each task gets its own copy.
    """

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(chunk) for chunk in split_by_bytes(batch, piece_bytes)]
            )
        release_memory()

    limit_arrow_batches(spark)
    return process_batches


def map_rows(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterator[Row]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as dicts, for rows that are expensive to process.

    Missing keys become null. Results are emitted in batches of a few megabytes.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + sum(
                len(v) for v in row.values() if isinstance(v, bytes)
            )
            if buffer_bytes >= _ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names."""
    return df.withColumns({name: struct[name] for name in field_names})


def group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed, rounded up to a multiple of the shuffle partitions."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(1, math.ceil(total_size / group_size / num_partitions))


def group_by_partition_id(df: DataFrame, id_col: str) -> GroupedData:
    """Group by an int column. Assigning ids round-robin balances partitions better than hashing."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), id_col).groupBy(
        id_col
    )


def prepare_lookup_join(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a hint for joining it with texts.

    Use a broadcast join if it is at most `LOOKUP_BROADCAST_BYTES` and the session allows
    broadcasts. Otherwise use a shuffle hash join, which still avoids sorting the texts.
    """
    lookup_df = materialize(lookup_df)
    broadcast_enabled = broadcast_threshold(lookup_df.sparkSession) >= 0
    can_broadcast = (
        broadcast_enabled and measure_size_bytes(lookup_df) <= LOOKUP_BROADCAST_BYTES
    )
    return lookup_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def filter_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop the rows that `decisions_df` marks as not `kept`, joining on `doc_id` and `row_hash`.

    A row that is kept several times is deduplicated. Only the keys of rows to drop or deduplicate
    are joined with the texts.
    """
    join_keys = col("doc_id").alias("_judged_id"), col("row_hash").alias("_judged_hash")
    per_key_df = decisions_df.groupBy(*join_keys).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    flagged_df = prepare_lookup_join(
        per_key_df.where(~col("kept") | (col("n") > 1)).drop("n")
    )
    join_condition = expr("doc_id <=> _judged_id") & (row_hash() == col("_judged_hash"))
    unflagged_df = docs.join(flagged_df, join_condition, "left_anti")
    if flagged_df.where("kept").isEmpty():
        return unflagged_df
    duplicates_df = docs.join(flagged_df.where("kept"), join_condition, "left_semi")
    return unflagged_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def collect_labelled_sample(examples_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a deterministic, stratified training sample of whole `text`s with a non-null `label`.

    Each label gets an equal share of `max_bytes` and may exceed it by its last text, so every label
    has at least one example. Duplicate texts count once.
    """
    labelled_df = examples_df.where(col("label").isNotNull()).select(
        "label", sanitize_text().alias("text")
    )
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    distinct_df = labelled_df.select(
        "label", sample_key.alias("draw"), row_bytes.alias("cost")
    ).distinct()
    label_stats = (
        distinct_df.groupBy("label").agg(F.sum("cost"), F.min("draw")).collect()
    )
    if not label_stats:
        return labelled_df.limit(0).toArrow()
    label_budget = max_bytes / len(label_stats)
    # Downsample to twice the budget first, so the window doesn't pull a whole label into one task.
    label_rates = [
        (label, max(2 * label_budget / total, min_key))
        for label, total, min_key in label_stats
    ]
    rate_map = create_map(*[lit(value) for entry in label_rates for value in entry])
    downsampled_df = labelled_df.where(sample_key <= rate_map[col("label")]).distinct()
    preceding_bytes = (
        F.sum(row_bytes).over(Window.partitionBy("label").orderBy(sample_key))
        - row_bytes
    )
    sample = (
        downsampled_df.withColumn("earlier", preceding_bytes)
        .where(col("earlier") < label_budget)
        .toArrow()
    )
    order = pc.sort_indices(sample, [("earlier", "ascending"), ("label", "ascending")])
    return sample.drop_columns("earlier").take(order)
