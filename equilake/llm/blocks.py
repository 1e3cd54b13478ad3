"""Hash-partition a corpus into blocks of whole documents for multi-pass operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    when,
)

from equilake.llm.corpus import (
    group_count,
    prepare_lookup_join,
    group_by_partition_id,
    release_memory,
    row_hash,
    select_id_and_text,
)
from equilake.session import materialize, shuffle_partitions

BLOCK_BYTES = 4 << 20

# Per-row overhead, so that rows with empty text also count toward the block size.
_ROW_BYTES = 64
_ORDER = [("doc_id", "ascending"), ("text", "ascending"), ("copies", "ascending")]

Pass = Callable[[int, pa.Table, pa.Table], pa.Table]


class DocumentBlocks:
    """Documents and their `row_hash`, partitioned into numbered blocks of about `BLOCK_BYTES`.

    A block's rows and their order are deterministic. Every pass and every task retry therefore
    sees the same block, and passes can refer to a word by its position in it. The passes of one
    query share a single shuffle of the texts.

    Duplicate rows always hash to the same block, causing skew. If they would fill a quarter of a
    block, they are collapsed into two rows, which is enough to detect the text as a duplicate.
    `zip_rows` expands them again.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        rows = select_id_and_text(docs).select(
            "*", row_hash(), lit(1).cast("long").alias("copies")
        )
        counts_df = rows.groupBy("row_hash", octet_length("text").alias("size")).count()
        size = col("size").cast("long")
        copies = col("count")
        is_hot = (copies > 2) & (copies * (size + _ROW_BYTES) > BLOCK_BYTES // 4)
        num_retained = when(is_hot, 2).otherwise(copies)
        totals = counts_df.agg(
            F.sum(num_retained * size), F.sum(num_retained), count_if(is_hot)
        ).first()
        self.text_bytes, row_count, self._folded = (total or 0 for total in totals)
        if self._folded:
            rows = _collapse_hot_rows(
                rows, prepare_lookup_join(counts_df.filter(is_hot).select("row_hash"))
            )
        num_blocks = group_count(
            self.spark, self.text_bytes + row_count * _ROW_BYTES, BLOCK_BYTES
        )
        block_id = pmod("row_hash", lit(num_blocks)).cast("int")
        self._groups = group_by_partition_id(
            rows.withColumn("block", block_id), "block"
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call `func` with each block's id and documents."""

        def process_block(key, docs):
            return _apply_to_block(func, key, docs)

        return self._groups.applyInArrow(process_block, schema)

    def zip(self, side_df: DataFrame, func: Pass, schema: str) -> DataFrame:
        """Like `map`, but cogroup with `side_df` on `block` and also pass its matching rows."""

        def process_block(key, docs, side_table):
            return _apply_to_block(func, key, docs, side_table)

        return self._groups.cogroup(
            group_by_partition_id(side_df, "block")
        ).applyInArrow(process_block, schema)

    def zip_rows(self, side_df: DataFrame, func: Pass, schema: str) -> DataFrame:
        """Like `zip`, but expand collapsed duplicates so that each gets an output row.

        `func` must return one row per document, in input order.
        """
        if not self._folded:
            return self.zip(side_df, func, schema)

        def apply_with_copies(
            block_id: int, docs: pa.Table, side_table: pa.Table
        ) -> pa.Table:
            return func(block_id, docs, side_table).append_column(
                "copies", docs["copies"]
            )

        return _expand_duplicates(
            materialize(self.zip(side_df, apply_with_copies, f"{schema}, copies long"))
        )


def _collapse_hot_rows(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Collapse the n duplicates of each hot row into two rows, with `copies` of 1 and n - 1."""
    counts_df = (
        rows.join(hot, "row_hash", "left_semi")
        .groupBy("doc_id", "text", "row_hash")
        .count()
    )
    copy_counts = array_remove(array(lit(1), col("count") - 1), 0)
    collapsed_df = counts_df.withColumn("copies", explode(copy_counts)).drop("count")
    return rows.join(hot, "row_hash", "left_anti").unionByName(collapsed_df)


def _expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, in chunks that are spread across tasks to avoid skew."""
    copies = col("copies")
    chunk_start = col("first_copy")
    chunk_size = ceil(sqrt(copies))
    chunk_starts = explode(sequence(lit(1), copies, chunk_size)).alias("first_copy")
    chunks_df = rows.filter(copies > 1).select("*", chunk_starts)
    shuffled_df = chunks_df.repartition(
        shuffle_partitions(rows.sparkSession), "doc_id", chunk_start
    )
    expanded_df = shuffled_df.select(
        "*", explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, copies)))
    )
    return (
        rows.filter(copies == 1).union(expanded_df.select(*rows.columns)).drop("copies")
    )


def _apply_to_block(
    func: Callable, key: tuple[pa.Scalar], docs: pa.Table, *side_tables: pa.Table
) -> pa.Table:
    result = func(key[0].as_py(), docs.sort_by(_ORDER), *side_tables)
    release_memory()
    return result
