"""Find exact duplicate documents without shuffling unique texts.

Each partition counts its text fingerprints in counting quotient filters, one per fingerprint range
(shard). The filters of a shard merge losslessly. A fingerprint with a count of one proves that its
text is unique; only the remaining candidates are re-read and compared byte by byte.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, lit, sha2, shiftright, substring

from equilake.llm.arrays import run_offsets, unpack
from equilake.llm.corpus import (
    batch_udf,
    group_count,
    filter_documents,
    prepare_lookup_join,
    group_by_partition_id,
    read_table,
    row_hash,
    select_id_and_text,
)
from equilake.llm.quotient_filter import CountingQuotientFilter
from equilake.operators.keyed import skew_join, null_safe_join
from equilake.session import materialize

FINGERPRINT_BITS = 48

_FINGERPRINTS_PER_TASK = 1 << 20


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
    largest id in each group is kept, and null ids rank lowest. Repeated rows are each counted and
    get identical output rows. Other columns are ignored, and empty input returns no rows.
    Lowering `fingerprint_bits` (1 to 60) adds candidates to compare but never changes the result.
    """
    return _flag_duplicates(docs, fingerprint_bits).drop("row_hash")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns.

    Repeated rows are returned once. Different texts that share an id, or have a null id, are
    evaluated independently.
    """
    return filter_documents(docs, _flag_duplicates(docs, FINGERPRINT_BITS))


def _flag_duplicates(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("A fingerprint has 1 to 60 bits.")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("*", row_hash())
    sha256_udf = batch_udf(spark, _hash_lowercase_texts, "string")
    digests = materialize(
        texts.select("doc_id", "row_hash", sha256_udf("text").alias("text_sha256"))
    )
    hash_prefix = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "row_hash", shiftright(hash_prefix, 60 - fingerprint_bits).alias("mark")
    )

    duplicate_fingerprints = materialize(
        _find_duplicate_fingerprints(fingerprints.select("mark"), fingerprint_bits)
    )
    candidates = prepare_lookup_join(
        skew_join(fingerprints, duplicate_fingerprints, ["mark"], "left_semi").drop(
            "mark"
        )
    )

    verified = _compare_bytes(
        null_safe_join(texts, candidates, ["row_hash"], "left_semi")
    )
    unique = null_safe_join(digests, candidates, ["row_hash"], "left_anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    rows = verified.unionByName(unique)
    return rows.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_hash"
    )


def _hash_lowercase_texts(texts: pa.Array) -> pa.Array:
    data, offsets = unpack(pc.ascii_lower(texts))
    digests = [
        hashlib.sha256(data[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]
    return pa.array(digests, pa.string())


def _find_duplicate_fingerprints(marks: DataFrame, num_bits: int) -> DataFrame:
    """Return the fingerprints (`mark`) that occur more than once, sharding by their high bits."""
    num_tasks = group_count(marks.sparkSession, marks.count(), _FINGERPRINTS_PER_TASK)
    filter_bits = max(num_bits - (num_tasks - 1).bit_length(), 0)

    def build_shard_filters(arrays: list[np.ndarray]) -> pa.RecordBatch:
        fingerprints, counts = np.unique(np.concatenate(arrays), return_counts=True)
        shards, low_bits = np.divmod(fingerprints, 1 << filter_bits)
        offsets = run_offsets(shards)
        filters = [
            CountingQuotientFilter.build(
                low_bits[start:end], counts[start:end], filter_bits
            ).to_bytes()
            for start, end in pairwise(offsets)
        ]
        return pa.record_batch(
            {"shard": shards[offsets[:-1]].astype(np.int32), "filter": filters}
        )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch["mark"].to_numpy())
            if sum(map(len, buffer)) >= 2 * _FINGERPRINTS_PER_TASK:
                yield build_shard_filters(buffer)
                buffer = []
        if buffer:
            yield build_shard_filters(buffer)

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        partial_filters = list(
            map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
        )
        low_bits, counts = CountingQuotientFilter.merge(partial_filters).entries()
        return pa.table(
            {"mark": shard["shard"][0].as_py() << filter_bits | low_bits[counts > 1]}
        )

    filters = marks.coalesce(num_tasks).mapInArrow(
        build_partition_filters, "shard int, filter binary"
    )
    return group_by_partition_id(filters, "shard").applyInArrow(
        find_shard_duplicates, "mark long"
    )


def _compare_bytes(suspects: DataFrame) -> DataFrame:
    """Verify candidates by grouping on the full text. Partial aggregation and salting handle skew."""
    lowercase_udf = batch_udf(suspects.sparkSession, pc.ascii_lower, "string")
    texts = materialize(
        suspects.select("doc_id", "row_hash", lowercase_udf("text").alias("text"))
    )
    groups = texts.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        sha2("text", 256).alias("text_sha256"),
    )
    return skew_join(texts, groups, ["text"]).drop("text")


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row of the `documents` table to the document that is kept for its text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
