import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from equilake.llm import count_min
from equilake.llm.blocks import DocumentBlocks
from equilake.llm.count_min import CountMin
from equilake.llm.words import split_words
from tests.llm.corpora import documents, random_text
from tests.support import assert_rows


@pytest.mark.parametrize("most_receivers", [7, 4], ids=["one relay", "two relays"])
def test_multi_stage_shuffle_preserves_estimates(spark, monkeypatch, most_receivers):
    rows = [
        (n, f"{random_text(n, 40, vocabulary=2000)} {'often ' * 90}") for n in range(50)
    ]
    blocks = DocumentBlocks(documents(spark, [*rows, (None, None)]))
    sketch = CountMin(depth=2, width=9000, slice_counters=400, top_level=255)

    def hash_words(block):
        words = split_words(block["text"])
        return words.digests()[0][words.codes]

    def estimate_block(_, block, responses):
        hashes = hash_words(block)
        levels = sketch.levels(hashes, responses).astype(np.int64)
        response_counts = np.full(len(hashes), len(responses))
        return pa.table(
            {"item": hashes.view(np.int64), "level": levels, "sent": response_counts}
        )

    def compute_estimates():
        responses = sketch.count(blocks, hash_words)
        return blocks.zip(responses, estimate_block, "item long, level long, sent long")

    single_stage_rows = compute_estimates().collect()
    monkeypatch.setattr(count_min, "MOST_RECEIVERS", most_receivers)
    multi_stage_df = compute_estimates()
    assert_rows(multi_stage_df.drop("sent"), [row[:2] for row in single_stage_rows])
    assert max(row.sent for row in single_stage_rows) == 45
    assert multi_stage_df.filter(multi_stage_df.sent > most_receivers).isEmpty()


@given(
    st.sampled_from([1, 2**16, 2**24, 2**24 + 1, 2**36]), st.sets(st.integers(0, 2**30))
)
def test_counters_round_trip_for_any_slice_width(slice_width, values):
    counter_indices = np.unique(
        np.array(sorted(values), np.int64) * max(slice_width >> 20, 1)
    )
    stage = count_min.SketchShuffleStage(slice_width, np.uint32)
    serialized = stage.cut(0, counter_indices, counter_indices % 1000 + 1)
    local_indices, counts, offsets = stage.read(serialized)
    slice_starts = np.repeat(
        serialized["slice"].to_numpy().astype(np.int64) * slice_width, np.diff(offsets)
    )
    assert (slice_starts + local_indices).tolist() == counter_indices.tolist()
    assert counts.tolist() == (counter_indices % 1000 + 1).tolist()
