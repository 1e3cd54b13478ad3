import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from equilake.llm.blocks import DocumentBlocks
from equilake.llm.corpus import read_table
from equilake.llm.count_min import CountMin
from equilake.llm.substring_dedup import remove_repeated_passages, run_substring_dedup
from equilake.llm.substring_dedup_sql import SUBSTRING_DEDUP, WORD_PATTERN
from equilake.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    connect_duckdb_with_documents,
    random_text,
)
from tests.support import assert_matches_sql, assert_rows, get_final_plan


def brute_force_dedup(rows, window):
    tokenized = [
        (doc_id, re.findall(WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for _, w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized, ngrams_by_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def test_sample_data_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    connection = connect_duckdb_with_documents(read_table(spark, data_dir, "documents"))
    assert_matches_sql(
        run_substring_dedup(spark, data_dir), connection, SUBSTRING_DEDUP
    )


def test_handles_edge_case_rows_and_window_length_boundary(spark):
    short = random_text(10, 34)
    exact = random_text(11, 35)
    intra_doc = random_text(12, 40)
    hot = random_text(13, 55)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"a {short} b"),
        (21, f"c {short} d"),
        (22, exact.replace(" ", "\n ")),
    ]
    rows += [
        (23, f"e {exact}"),
        (24, f"{intra_doc} f {intra_doc}"),
        (25, exact.upper()),
        (26, "ha " * 36),
    ]
    rows += [
        (n, f"{random_text(n, 9)} {hot} {random_text(-n - 999, 9)}")
        for n in range(100, 400)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(result, brute_force_dedup(rows, 35))


@pytest.mark.parametrize("window", [1, 6])
def test_saturated_sketch_does_not_change_results(spark, window):
    rows = [
        (n, random_text(n, n, vocabulary=4 if window > 1 else 900)) for n in range(60)
    ]
    tiny_sketch = CountMin(depth=2, width=5, slice_counters=3, top_level=1)
    with mock.patch.object(
        CountMin, "for_words_of", staticmethod(lambda *_, **__: tiny_sketch)
    ):
        result = remove_repeated_passages(documents(spark, rows), window)
    assert_rows(result, brute_force_dedup(rows, window))


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rows = [(n, random_text(n, 200, vocabulary=100_000)) for n in range(100)]
    blocks = DocumentBlocks(documents(spark, rows))
    sketch = CountMin.for_words_of(blocks, depth=2)

    def hash_words(block):
        words = split_words(block["text"])
        return words.digests()[0][words.codes]

    def estimate_block(_, block, responses):
        words = split_words(block["text"])
        levels = sketch.levels(hash_words(block), responses)
        return pa.table(
            {"word": words.vocabulary.take(words.codes), "repeats": levels > 0}
        )

    estimates_df = blocks.zip(
        sketch.count(blocks, hash_words), estimate_block, "word string, repeats boolean"
    )
    counts = Counter(word for _, text in rows for word in text.split())
    is_repeated, predicted = np.array(
        [(counts[word] > 1, repeats) for word, repeats in estimates_df.collect()]
    ).T
    assert predicted[is_repeated].all() and predicted[~is_repeated].mean() < 0.05


def test_all_passes_reuse_one_text_scan_and_shuffle(spark, sample_data):
    plan = get_final_plan(run_substring_dedup(spark, sample_data / "sf0.001"))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
