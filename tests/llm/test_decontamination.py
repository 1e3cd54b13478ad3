import random

import numpy as np
import pytest

from equilake.llm import decontamination, qgram_filter
from equilake.llm.arrays import lengths_to_offsets
from equilake.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    run_decontamination,
)
from equilake.llm.qgram_filter import PassageIndex
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_sample_rows
from tests.support import assert_rows, get_final_plan, make_df

# A synthetic 80-character benchmark question.
QUESTION = (
    "Which river carries the most water into the northern sea in a usual spring week?"
)


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def substring_edit_distance(passage, text):
    """Return the minimum unbanded edit distance from `passage` to any substring of `text`."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text != symbol), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def apply_random_edits(passage, num_edits, rng):
    symbols = list(passage)
    operations = rng.choice([["insert"], ["delete"], ["insert", "delete", "replace"]])
    for _ in range(num_edits):
        position = rng.randrange(len(symbols))
        operation = rng.choice(operations)
        symbols[position : position + (operation != "insert")] = [99] * (
            operation != "delete"
        )
    return symbols


@pytest.mark.parametrize(
    ("alphabet", "q", "rate"), [(2, 8, 0.1), (4, 4, 0.2), (20, 8, 0.1)]
)
def test_qgram_filter_matches_full_alignment(monkeypatch, alphabet, q, rate):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 150)
    rng = random.Random(alphabet)
    passages = [
        rng.choices(range(alphabet), k=rng.randrange(q, 100)) for _ in range(12)
    ]
    code_points = np.concatenate(passages).astype(np.uint32)
    index = PassageIndex(
        code_points, lengths_to_offsets(list(map(len, passages))), q, rate
    )
    for _ in range(40):
        text = []
        for passage_id in rng.sample(range(12), 3):
            text += rng.choices(range(alphabet), k=rng.choice([0, 40]))
            num_edits = index.budgets[passage_id] + rng.choice([-1, 0, 0, 1])
            text += apply_random_edits(passages[passage_id], num_edits, rng)
        text = np.array(text, np.uint32)
        distances = [substring_edit_distance(passage, text) for passage in passages]
        matches = sorted(index.search(text)[:, [0, 3]].tolist(), reverse=True)
        assert dict(matches) == {
            n: d for n, d in enumerate(distances) if d <= index.budgets[n]
        }


def test_finds_exactly_the_benchmark_leaks_in_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    items = read_sample_rows(data_dir, "benchmark")
    expected = [
        (doc["doc_id"], item["item_id"], start, start + len(item["text"]), 0)
        for doc in read_sample_rows(data_dir)
        for item in items
        if (start := doc["text"].find(item["text"])) >= 0
    ]
    assert expected
    assert_rows(run_decontamination(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_handles_edge_case_rows_and_edit_distance_boundary(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)

    def corrupt_question(num_edits):
        return "".join(
            "#" if n % 8 == 4 and n < 8 * num_edits else c
            for n, c in enumerate(QUESTION)
        )

    long_item = random_text(30, 100)
    long_text = random_text(31, 50_000)
    items = [
        (1, QUESTION),
        (None, long_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "é  " + QUESTION.upper().replace(" ", " \n")),
        (21, corrupt_question(8)),
        (22, corrupt_question(9)),
        (23, long_text + QUESTION),
        (24, long_item[200:400]),
        (25, QUESTION[:40]),
        (26, QUESTION[40:]),
        (None, QUESTION),
    ]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, [*items, (5, " " * 50)])
    expected = [(20, 1, 3, 97, 0), (21, 1, 0, 80, 8), (None, 1, 0, 80, 0)]
    expected += [
        (23, 1, len(long_text), len(long_text) + 80, 0),
        *[(24, None, 0, 200, 0)] * 2,
    ]
    assert_rows(
        find_benchmark_matches(docs.coalesce(1).sort("doc_id"), benchmark), expected
    )

    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_rows(
        decontaminated_df.select("doc_id"),
        [(22,), (25,), (26,), *(row[:1] for row in EDGE_CASE_ROWS)],
    )


def test_plan_evaluates_search_udf_once(spark, sample_data):
    plan = get_final_plan(run_decontamination(spark, sample_data / "sf0.001"))
    assert plan.count("ArrowEvalPython") == 1


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, QUESTION)])
    benchmark = make_benchmark_df(spark, [(1, QUESTION)])
    assert find_benchmark_matches(docs, make_benchmark_df(spark, [])).collect() == []
    assert find_benchmark_matches(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 1


def test_drop_contaminated_processes_large_benchmark_one_block_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    items = [(n, random_text(900 + n, 30)) for n in range(8)]
    clean_rows = [(n, random_text(n, 40)) for n in range(8)] + [(None, None)] * 2
    docs = documents(
        spark, clean_rows + [(n, f"{random_text(n, 9)} {item}") for n, item in items]
    )
    decontaminated_df = drop_contaminated(
        docs, make_df(spark, "item_id long, text string", items)
    )
    assert decontaminated_df.dtypes == docs.dtypes
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert get_final_plan(decontaminated_df).count("apply(") == 1
