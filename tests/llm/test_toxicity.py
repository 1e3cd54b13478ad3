import random
import zlib

import numpy as np
import pytest

from equilake.llm.recurrent import Network
from equilake.llm.toxicity import (
    drop_toxic,
    run_toxicity,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_sample_rows
from tests.support import assert_rows, make_df

# Synthetic insults for these tests.
INSULTS = ["grobnak", "grobnaks", "grobnakish", "zurple", "zurpled"]


def insert_insult(text, position, insult):
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, random_text(n, 150)) for n in range(100, 400)]
    rows += [
        (n, insert_insult(random_text(n, 150), n % 150, rng.choice(INSULTS)))
        for n in range(400, 500)
    ]
    labels = [(n, int(n >= 400)) for n, _ in rows] + [
        (1, 1),
        (4, None),
        (None, 1),
        (100, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(inputs=3, hidden=2, random=rng)
    network.parameters = {
        name: rng.normal(size=v.shape) for name, v in network.parameters.items()
    }
    embeddings = rng.normal(size=(6, 3))
    tokens = rng.integers(6, size=(5, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    labels = np.array([1, 0, 1, 0])

    def compute_loss():
        logits = network.logits(embeddings, tokens, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, d_embeddings = network.gradients(embeddings, tokens, mask, labels)
    pairs = [(values, gradients[name]) for name, values in network.parameters.items()]
    for values, gradient in [*pairs, (embeddings, d_embeddings)]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    rows = run_toxicity(spark, data_dir).collect()
    assert len(rows) == len(read_sample_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    is_toxic, predicted = np.array(pairs, bool).T
    assert predicted[is_toxic].mean() > 0.85 and is_toxic[predicted].mean() > 0.85


def test_detects_single_insult_at_any_position_and_in_unseen_form(spark, model):
    rows = [
        (n, insert_insult(random_text(n + 1000, 70), n, "Zurple!")) for n in range(71)
    ]
    rows += [
        (80, insert_insult(random_text(9, 30_000), 29_999, "grobnak")),
        (81, "you grobnakery"),
    ]
    assert drop_toxic(documents(spark, rows), model).select("doc_id").collect() == []


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_rows(drop_toxic(docs, model), docs.collect())
    blank_text_df = with_toxicity(docs.filter("doc_id IN (1, 2, 3)"), model)
    assert_rows(blank_text_df.select("score", "predicted"), [(0.0, 0)] * 3)
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 0), (7, 0)], [(4, 1)], [(4, 0), (2, 1)]])
def test_keeps_all_rows_when_training_data_is_missing_a_class(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(docs, make_labels_df(spark, labels))
    assert model is None and drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)
