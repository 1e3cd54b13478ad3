"""Remove passages that occur more than once anywhere in the corpus.

Grouping every word window would shuffle many times the corpus size, so a count-min sketch first
filters out windows that occur only once. The remaining candidates are grouped by a 128-bit digest
to eliminate false positives. The sketch never underestimates, so no duplicates are missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from equilake.llm.arrays import (
    lengths_to_offsets,
    pack,
    rolling_hashes,
    run_offsets,
    unpack,
)
from equilake.llm.blocks import DocumentBlocks
from equilake.llm.corpus import group_count, group_by_partition_id, read_table
from equilake.llm.count_min import CountMin
from equilake.llm.words import split_words

WINDOW_WORDS = 35

_TEXT_BYTES_PER_SHARD = 12 << 20
_REPEATS_IN_BLOCK = -1
_CANDIDATE_SCHEMA = (
    "shard int, block int, digests binary, positions binary, marks binary"
)
_VERIFICATION_SCHEMA = "block int, false_alarms binary, marks binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages and return `doc_id`, `n_words`, `n_removed` and `text` per row.

    Text is split on ASCII whitespace and words are compared without normalization. A word is
    removed if it belongs to a `window_size`-word sequence that also occurs elsewhere in the input,
    including in the same document. The remaining words are joined with single spaces. All
    occurrences are removed, including those in duplicate rows, so no tie-breaking is needed.

    Null or empty texts have no words, and texts shorter than the window keep all their words.
    Null and duplicate IDs are passed through, other columns are ignored, and empty input returns
    no rows.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    blocks = DocumentBlocks(docs)
    sketch = CountMin.for_words_of(blocks, depth=2, top_level=1)
    num_shards = group_count(
        docs.sparkSession, blocks.text_bytes, _TEXT_BYTES_PER_SHARD
    )

    def shard_candidates(
        block_id: int, rows: pa.Table, block_estimates: pa.Table
    ) -> pa.Table:
        windows = _Windows(rows, window_size)
        first_half = windows.hashes(0)
        candidate_idx = np.flatnonzero(sketch.levels(first_half, block_estimates))
        digests = np.stack(
            [first_half[candidate_idx], windows.hashes(1)[candidate_idx]], axis=1
        )
        return _partition_by_shard(
            block_id,
            digests,
            windows.positions[candidate_idx].astype(np.int32),
            num_shards,
        )

    estimates = sketch.count(blocks, lambda rows: _Windows(rows, window_size).hashes(0))
    candidates = blocks.zip(estimates, shard_candidates, _CANDIDATE_SCHEMA)
    verification = group_by_partition_id(candidates, "shard").applyInArrow(
        _find_false_positives, _VERIFICATION_SCHEMA
    )
    return blocks.zip_rows(
        verification,
        lambda _, rows, block_verification: _remove_duplicate_windows(
            rows, block_verification, window_size
        ),
        _RESULT_SCHEMA,
    )


class _Windows:
    """Sliding word windows over a block, identified by their start positions."""

    def __init__(self, rows: pa.Table, window_size: int) -> None:
        words = split_words(rows["text"])
        self.positions = words.runs(window_size)
        self._codes = words.codes
        self._digests = words.digests()
        self._length = window_size

    def hashes(self, digest_half: int) -> np.ndarray:
        return rolling_hashes(self._digests[digest_half][self._codes], self._length)[
            self.positions
        ]


def _group(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode 128-bit digests as distinct uint64 pairs and one index per input."""
    encoded = pack(
        digests.ravel(), np.arange(0, digests.size + 1, 2)
    ).dictionary_encode()
    return (
        unpack(encoded.dictionary, np.uint64)[0].reshape(-1, 2),
        encoded.indices.to_numpy(),
    )


def _partition_by_shard(
    block_id: int, digests: np.ndarray, positions: np.ndarray, num_shards: int
) -> pa.Table:
    """Deduplicate a block's digests and hash-partition them into shards.

    One output row stores a bitmap of all candidate positions in `marks`, so the shards only need
    to report the few false positives.
    """
    distinct_digests, codes = _group(digests)
    is_unique = np.bincount(codes)[codes] == 1
    unique_positions = np.full(len(distinct_digests), _REPEATS_IN_BLOCK, np.int32)
    unique_positions[codes[is_unique]] = positions[is_unique]
    shard_ids = (distinct_digests[:, 1] % num_shards).astype(np.int32)
    order = np.argsort(shard_ids)
    offsets = run_offsets(shard_ids[order])
    num_rows = len(offsets) - 1
    bitmap = np.packbits(np.bincount(positions))
    has_bitmap = np.arange(num_rows) == block_id % max(num_rows, 1)
    return pa.table(
        {
            "shard": shard_ids[order[offsets[:-1]]],
            "block": np.full(num_rows, block_id, np.int32),
            "digests": pack(distinct_digests[order].ravel(), 2 * offsets),
            "positions": pack(unique_positions[order], offsets),
            "marks": pack(bitmap, lengths_to_offsets(has_bitmap * len(bitmap))),
        }
    )


def _find_false_positives(suspects: pa.Table) -> pa.Table:
    """Return, per block, the positions of candidate windows that occur only once in the corpus."""
    _, codes = _group(unpack(suspects["digests"], np.uint64)[0])
    positions, offsets = unpack(suspects["positions"], np.int32)
    is_unique = (np.bincount(codes)[codes] == 1) & (positions != _REPEATS_IN_BLOCK)
    false_positives = pack(positions[is_unique], lengths_to_offsets(is_unique)[offsets])
    return suspects.select(["block", "marks"]).add_column(
        1, "false_alarms", false_positives
    )


def _remove_duplicate_windows(
    rows: pa.Table, verification: pa.Table, window_size: int
) -> pa.Table:
    words = split_words(rows["text"])
    is_duplicate = np.unpackbits(unpack(verification["marks"])[0])
    is_duplicate[unpack(verification["false_alarms"], np.int32)[0]] = 0
    starts = np.flatnonzero(is_duplicate)
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window_size] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    retained_words = pa.LargeListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[keep_mask])
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "text": pc.binary_join(retained_words, " "),
        }
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a SHA-256 of each cleaned text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")
