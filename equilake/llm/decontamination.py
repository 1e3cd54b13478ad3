"""Find the documents that contain an exact or approximate match of a benchmark item.

The items are indexed in blocks of bounded size. Each block is broadcast and matched against every
document, so no text is shuffled. Only a very large benchmark needs more than one block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
)

from equilake.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from equilake.llm.corpus import (
    batch_udf,
    filter_documents,
    read_documents,
    read_table,
    row_hash,
    text_bytes,
    sanitize_text,
)
from equilake.llm.qgram_filter import GAP, PassageIndex
from equilake.llm.words import code_points
from equilake.operators.ordering import with_position
from equilake.session import materialize

BLOCK_BYTES = 2 << 20

_MATCHES = "array<struct<item_id: long, start: long, end: long, edits: long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    Matching is case-insensitive, and runs of ASCII whitespace collapse to one space. Items are
    split into passages of `passage_chars` with 50% overlap, so long items can match partially. A
    passage's edit distance may be up to `error_rate` of its length, but under one edit per `q`
    characters. Items shorter than `least_chars` are skipped, as they would match by chance.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    least_chars: int = 24

    def __post_init__(self) -> None:
        if not (1 <= self.q <= self.least_chars <= self.passage_chars):
            raise ValueError("Need 1 <= q <= least_chars <= passage_chars.")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("The q-gram lemma needs 0 <= error_rate * q < 1.")


def find_benchmark_matches(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and `benchmark_df` row (`item_id`, `text`) that it contains.

    `start` and `end` are the zero-based, end-exclusive character offsets of the span covering all
    matched passages; `edits` is their minimum edit distance. Null and empty texts match nothing.
    Null ids are preserved, and duplicate rows in either table each produce a match. Other columns
    are ignored, and either table may be empty.
    """
    match_dfs = [
        docs.select("doc_id", inline(matches))
        for matches in _build_match_expressions(benchmark_df, config)
    ]
    empty_df = docs.select("doc_id", inline(lit(None).cast(_MATCHES))).limit(0)
    return reduce(DataFrame.union, match_dfs, empty_df)


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_benchmark_matches` would match, preserving all columns."""
    clean_filters = [
        size(matches) == 0 for matches in _build_match_expressions(benchmark_df, config)
    ]
    first_filter, *other_filters = clean_filters or [lit(True)]
    if not other_filters:
        return docs.filter(first_filter)
    # Spark would combine chained filters, and every task would hold the indexes of all blocks.
    contaminated_dfs = [
        docs.filter(~is_clean).select("doc_id", row_hash())
        for is_clean in other_filters
    ]
    decisions_df = reduce(DataFrame.union, contaminated_dfs).withColumn(
        "kept", lit(False)
    )
    return filter_documents(docs.filter(first_filter), decisions_df)


def _build_match_expressions(
    benchmark_df: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    """Yield one expression per benchmark block, listing a text's matches in that block."""
    spark = benchmark_df.sparkSession
    items = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    )
    for block_df in _split_into_blocks(
        items.filter(length("text") >= config.least_chars)
    ):
        if block_index := _Benchmark.of(block_df.toArrow(), config):
            yield batch_udf(spark, block_index.matches, _MATCHES, piece_bytes=1 << 20)(
                sanitize_text()
            )


def _split_into_blocks(items: DataFrame) -> list[DataFrame]:
    """Split the items into blocks of `BLOCK_BYTES`. Only a block's last item can overrun it."""
    num_blocks = text_bytes(items) // BLOCK_BYTES + 1
    if num_blocks == 1:
        return [items]
    sized_df = items.withColumns(
        {"row": monotonically_increasing_id(), "n": octet_length("text")}
    )
    positioned_df = materialize(
        with_position(materialize(sized_df), [], ["row"], weight="n")
    )
    block_id = floor(col("position") / BLOCK_BYTES)
    return [
        positioned_df.filter(block_id == i).select(*items.columns)
        for i in range(num_blocks)
    ]


class _NormalizedTexts:
    """Lowercased, whitespace-collapsed texts, concatenated with `gap` separators before each."""

    def __init__(self, texts: pa.Array, gap: int) -> None:
        chars, self._bounds = code_points(pc.utf8_lower(texts))
        is_space = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
        is_extra_space = np.concatenate([[False], is_space]) & np.concatenate(
            [is_space, [False]]
        )
        is_extra_space[self._bounds] = False
        dropped_indices = np.flatnonzero(is_extra_space)
        offsets = self._bounds - np.searchsorted(dropped_indices, self._bounds)
        collapsed = np.where(is_space, np.uint32(0x20), chars)[~is_extra_space[:-1]]
        self.points = np.insert(collapsed, np.repeat(offsets[:-1], gap), GAP)
        self.starts = offsets[:-1] + gap * np.arange(1, len(offsets))
        self.lengths = np.diff(offsets)
        self._gap = gap
        self._dropped_before = dropped_indices - np.arange(len(dropped_indices))

    def original(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map positions in `points` to offsets in the original texts, clamped to their bounds."""
        clamped = np.clip(
            position, self.starts[text], self.starts[text] + self.lengths[text]
        )
        unpadded = clamped - self._gap * (text + 1)
        return (
            unpadded
            + np.searchsorted(self._dropped_before, unpadded, "right")
            - self._bounds[text]
        )


@dataclass(frozen=True)
class _Benchmark:
    item_ids: pa.Array
    item_of_passage: np.ndarray
    index: PassageIndex

    @classmethod
    def of(cls, items: pa.Table, config: MatchConfig) -> "_Benchmark | None":
        normalized = _NormalizedTexts(pc.ascii_trim_whitespace(items["text"]), gap=0)
        passage_chars = config.passage_chars
        stride = (config.passage_chars + 1) // 2
        last_start = np.maximum(normalized.lengths - passage_chars, 0)
        passage_counts = (-(-last_start // stride) + 1) * (
            normalized.lengths >= config.least_chars
        )
        item_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        if not len(item_idx):
            return None
        starts = normalized.starts[item_idx] + np.minimum(
            concat_ranges(0, passage_counts) * stride, last_start[item_idx]
        )
        lengths = np.minimum(normalized.lengths[item_idx], passage_chars)
        passages = normalized.points[
            concat_ranges(starts, lengths)
        ], lengths_to_offsets(lengths)
        index = PassageIndex(*passages, config.q, config.error_rate)
        return cls(items["item_id"].combine_chunks(), item_idx, index)

    def matches(self, texts: pa.Array) -> pa.Array:
        # Crossing a gap exceeds every edit budget, so no match spans two texts.
        normalized = _NormalizedTexts(texts, gap=int(self.index.budgets.max()) + 1)
        passage_idx, start, end, edits = self.index.search(normalized.points).T
        text_idx = np.searchsorted(normalized.starts, end - 1, "right") - 1
        pair_keys = text_idx * len(self.item_ids) + self.item_of_passage[passage_idx]
        order = np.argsort(pair_keys)
        group_starts = run_offsets(pair_keys[order])[:-1]
        text_idx, item_idx = np.divmod(
            pair_keys[order][group_starts], len(self.item_ids)
        )
        fields = {
            "item_id": self.item_ids.take(item_idx),
            "start": normalized.original(
                text_idx, np.minimum.reduceat(start[order], group_starts)
            ),
            "end": normalized.original(
                text_idx, np.maximum.reduceat(end[order], group_starts)
            ),
            "edits": np.minimum.reduceat(edits[order], group_starts),
        }
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item id and matched span."""
    docs = read_documents(spark, data_dir)
    return find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
