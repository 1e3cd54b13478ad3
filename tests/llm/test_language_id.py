import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from equilake.llm.chain import ChainPosterior
from equilake.llm.corpus import collect_labelled_sample, read_table
from equilake.llm.language_id import (
    run_language_id,
    train_language_model,
    with_language,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_sample_rows
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def model(spark, sample_data):
    docs = read_table(spark, sample_data / "sf0.01", "documents")
    return train_language_model(docs.filter("doc_id < 500"))


def test_forward_backward_matches_sum_over_all_label_paths():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 12])
    scores = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        tokens = range(start, end)
        paths = np.array(list(product(range(3), repeat=len(tokens))), int)
        log_scores = scores[tokens, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = ChainPosterior(scores, offsets, transitions)
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.expected_transitions(), transition_counts)


def test_predicts_language_of_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir)}
    rows = run_language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_segments_code_switched_text_at_language_boundaries(spark, sample_data, model):
    held_out_rows = [
        row for row in read_sample_rows(sample_data / "sf0.01") if row["doc_id"] >= 900
    ]
    segments = [
        (row["lang"], " ".join(row["text"].split()[20:28]) + " ")
        for row in held_out_rows
    ]
    true_labels = np.array([lang for lang, segment in segments for _ in segment])
    docs = documents(spark, [(1, "".join(segment for _, segment in segments))])
    spans = with_language(docs, model).first().lang_spans
    assert sum(
        (true_labels[start:end] == lang).sum() for lang, start, end in spans
    ) > 0.93 * len(true_labels)
    assert np.array_equal(model.transitions.argmax(axis=1), range(len(model.languages)))


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3 = 🙂 \u0301"), (10, "漢字")])
    rows = with_language(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 9}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )
    assert with_language(documents(spark, []), model).collect() == []
    assert (
        with_language(documents(spark, [(1, None)]), model).first().lang_pred == "und"
    )


def test_training_on_fewer_than_two_languages(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    for lang, expected in (None, ("und", 0.0)), ("xx", ("xx", 1.0)):
        model = train_language_model(docs.withColumn("lang", lit(lang)))
        result = with_language(docs, model).select("lang_pred", "score")
        assert_rows(result, [expected, ("und", 0.0)])


def test_training_sample_is_bounded_and_keeps_rare_label(spark):
    rows = [("common" if n > 2 else "rare", random_text(n, 100)) for n in range(2000)]
    sample = collect_labelled_sample(
        make_df(spark, "label string, text string", rows), 100_000
    )
    assert 25_000 < sample["text"].nbytes < 55_000
    assert sample["label"].to_pylist().count("rare") == 3
