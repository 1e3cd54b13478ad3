import pyarrow as pa
import pyarrow.compute as pc
import pytest

from equilake.llm import blocks
from equilake.llm.blocks import DocumentBlocks
from equilake.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from equilake.llm.substring_dedup import remove_repeated_passages
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.corpora import documents, replace_words, random_text
from tests.support import assert_rows

PLAIN_DOCS = [(n, random_text(n, 50)) for n in range(600)]
HOT = {
    "null ids": [(None, random_text(n, 50)) for n in range(1000, 1300)],
    "one id": [(5, random_text(n, 50)) for n in range(1000, 1300)],
    "one row": [(700, replace_words(random_text(7, 50), [49], "x"))] * 300,
    "one blank row": [(None, None)] * 300,
}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4 << 10)


@pytest.mark.parametrize("hot", HOT)
def test_skewed_ids_do_not_create_oversized_blocks(spark, hot):
    def measure_block(_, docs):
        return pa.table(
            {"rows": [len(docs)], "size": [pc.sum(pc.binary_length(docs["text"]))]}
        )

    block_sizes = DocumentBlocks(documents(spark, PLAIN_DOCS + HOT[hot])).map(
        measure_block, "rows long, size long"
    )
    assert all(
        num_rows < 40 and num_bytes < 3 * blocks.BLOCK_BYTES
        for num_rows, num_bytes in block_sizes.collect()
    )


def test_collapsed_duplicate_rows_each_get_a_result(spark):
    rows = (
        PLAIN_DOCS[:60]
        + HOT["one row"]
        + HOT["one blank row"]
        + [(701, random_text(701, 900))] * 3
    )
    docs = documents(spark, rows)
    assert_rows(
        remove_repeated_passages(docs), test_substring_dedup.brute_force_dedup(rows, 35)
    )
    assert_rows(
        near_duplicate_groups(docs),
        test_jaccard_join.brute_force_clusters(rows, SimilarityConfig()),
    )
