"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

Distinguishing unique from repeated items takes several counters per item, so the sketch is too
large to collect or broadcast. Its counters are partitioned into slices instead. Each block sends
its nonzero counters to their slices. A slice sums the partial sketches and responds to each block
with the merged values of the same counters. The items themselves are never shuffled, and a frequent
item costs a single entry per block.

With millions of slices, a block would have only a counter or two per slice, and the row overhead
would exceed the size of the text. Blocks therefore send to whole regions of slices, as in a tree
aggregation. A relay (an intermediate aggregator) sums the sketches of many blocks for one region
and forwards the sum as if it were a block. Responses return along the same path. The estimates do
not depend on the number of relays.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from equilake.llm.arrays import pack, run_offsets, mix_hashes, unpack
from equilake.llm.blocks import DocumentBlocks
from equilake.llm.corpus import group_count, group_by_partition_id
from equilake.session import shuffle_partitions

# Maximum fan-out. Splitting a sender's ~1M counters into more rows costs more than adding a relay.
MOST_RECEIVERS = 1 << 15

_SLICE_COUNTERS = 1 << 23
_LEVELS_PER_DOUBLING = 8
# A float32 sum is exact up to this value, so it is deterministic across orderings and retries.
_LARGEST_COUNT = 1 << 24
_SKETCH = "slice int, block int, low_gaps binary, high_gaps binary, counts binary"
_ANSWER = "slice int, block int, levels binary"


@dataclass(frozen=True)
class SketchShuffleStage:
    """One shuffle stage, in which a sketch is serialized as one row per `span` counters.

    Counter indices are delta-encoded. The high bytes are stored separately, where they compress
    to almost nothing.
    """

    span: int
    count_type: type

    def cut(self, sender_id: int, counters: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Encode ascending `counters` as rows. Counts saturate at the maximum of `count_type`."""
        offsets = run_offsets(counters // self.span)
        deltas = np.diff(counters, prepend=0)
        slice_ids, deltas[offsets[:-1]] = np.divmod(counters[offsets[:-1]], self.span)
        counts = np.minimum(counts, np.iinfo(self.count_type).max)
        return pa.table(
            {
                "slice": slice_ids.astype(np.int32),
                "block": np.full(len(slice_ids), sender_id, np.int32),
                "low_gaps": pack(deltas.astype(np.uint16), offsets),
                "high_gaps": pack((deltas >> 16).astype(self._high_type), offsets),
                "counts": pack(counts.astype(self.count_type), offsets),
            }
        )

    def read(self, sketches: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode rows into span-relative counter indices, their counts, and row offsets."""
        low_bits, offsets = unpack(sketches["low_gaps"], np.uint16)
        deltas = (
            unpack(sketches["high_gaps"], self._high_type)[0].astype(np.int64) << 16
            | low_bits
        )
        counters = np.cumsum(deltas)
        counters -= np.repeat((counters - deltas)[offsets[:-1]], np.diff(offsets))
        return counters, unpack(sketches["counts"], self.count_type)[0], offsets

    @property
    def _high_type(self) -> np.dtype:
        return np.min_scalar_type((self.span - 1) >> 16)


@dataclass(frozen=True)
class CountMin:
    """A sketch of `depth` x `width` counters, flattened and split into slices of `slice_counters`.

    Counts are reported as logarithmic levels up to `top_level`. Level 0 is a count of one, and
    since the sketch never underestimates, it guarantees that the item is unique.
    """

    depth: int
    width: int
    slice_counters: int
    top_level: int

    @classmethod
    def for_words_of(
        cls, blocks: DocumentBlocks, depth: int, top_level: int = 255
    ) -> "CountMin":
        """Size a sketch for one item per word. One counter per byte leaves five in six at zero."""
        width = blocks.text_bytes + 1
        num_slices = group_count(blocks.spark, depth * width, _SLICE_COUNTERS)
        return cls(depth, width, math.ceil(depth * width / num_slices), top_level)

    def count(
        self, blocks: DocumentBlocks, extract_items: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count the hashed items of all blocks, and return the responses that `levels` reads."""
        stages = self._hops()

        def build_sketch(block_id: int, docs: pa.Table) -> pa.Table:
            sparse_counts = np.unique(
                self._counters(extract_items(docs)), return_counts=True
            )
            return stages[0].cut(block_id, *sparse_counts)

        return self._answer(blocks.map(build_sketch, _SKETCH), *stages)

    def levels(self, items: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return each item's level, given the items counted for a block and its responses."""
        return (
            _lookup_counter_levels(self._counters(items), responses)
            .reshape(self.depth, -1)
            .min(axis=0)
        )

    def _counters(self, items: np.ndarray) -> np.ndarray:
        indices = [
            mix_hashes(items, row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(indices).view(np.int64)

    def _hops(self) -> list[SketchShuffleStage]:
        """Plan the fewest shuffle stages that reach every slice, with equal fan-out per stage."""
        num_slices, num_stages = (
            math.ceil(self.depth * self.width / self.slice_counters),
            1,
        )
        while MOST_RECEIVERS**num_stages < num_slices:
            num_stages += 1
        fan_out = math.ceil(num_slices ** (1 / num_stages))
        first_span, *relay_spans = (
            self.slice_counters * fan_out**i for i in reversed(range(num_stages))
        )
        return [
            SketchShuffleStage(first_span, np.uint8),
            *(SketchShuffleStage(span, np.uint32) for span in relay_spans),
        ]

    def _answer(
        self,
        sketches_df: DataFrame,
        stage: SketchShuffleStage,
        *next_stages: SketchShuffleStage,
    ) -> DataFrame:
        """Return a row of merged levels for each row of `sketches_df`, as encoded by `stage`."""
        if not next_stages:
            slice_groups = group_by_partition_id(sketches_df, "slice")
            return slice_groups.applyInArrow(
                lambda sketches: self._merge(sketches, stage), _ANSWER
            )

        def combine_sketches(key, sketches):
            region, relay = (scalar.as_py() for scalar in key)
            counters, counts, _ = stage.read(sketches)
            unique_counters, inverse = np.unique(counters, return_inverse=True)
            return next_stages[0].cut(
                relay,
                region * stage.span + unique_counters,
                np.bincount(inverse, counts),
            )

        def route_responses(sketches, responses):
            counters, _, offsets = stage.read(sketches)
            return _build_responses(
                sketches, _lookup_counter_levels(counters, responses), offsets
            )

        fan_out = stage.span // next_stages[0].span
        sketch_groups = _group_by_relay(sketches_df, "slice", f"block div {fan_out}")
        responses_df = self._answer(
            sketch_groups.applyInArrow(combine_sketches, _SKETCH), *next_stages
        )
        response_groups = _group_by_relay(responses_df, f"slice div {fan_out}", "block")
        return sketch_groups.cogroup(response_groups).applyInArrow(
            route_responses, _ANSWER
        )

    def _merge(self, sketches: pa.Table, stage: SketchShuffleStage) -> pa.Table:
        counters, counts, offsets = stage.read(sketches)
        # A float counter saturates at a large count, whereas an integer would overflow and wrap.
        totals = np.zeros(self.slice_counters, np.float32)
        np.add.at(totals, counters, counts.astype(np.float32))
        merged_counts = np.minimum(totals[counters], _LARGEST_COUNT)
        levels = np.minimum(
            _LEVELS_PER_DOUBLING * np.log2(merged_counts), self.top_level
        )
        return _build_responses(sketches, levels.astype(np.uint8), offsets)


def _group_by_relay(df: DataFrame, region: str, relay: str) -> GroupedData:
    keys = {"region": expr(region).cast("int"), "relay": expr(relay).cast("int")}
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.withColumns(keys).repartition(num_partitions, *keys).groupBy(*keys)


def _build_responses(
    sketches: pa.Table, levels: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return sketches.select(["slice", "block"]).append_column(
        "levels", pack(levels, offsets)
    )


def _lookup_counter_levels(counters: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the level of each counter.

    `responses` holds one level for each distinct counter that was sent, in ascending counter order.
    """
    merged_levels, _ = unpack(responses.sort_by("slice")["levels"])
    return merged_levels[np.unique(counters, return_inverse=True)[1]]
