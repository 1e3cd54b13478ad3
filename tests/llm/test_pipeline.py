from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, random_text
from tests.support import assert_rows, make_df

# A synthetic insult and benchmark item.
INSULT, ITEM = "grobnak", random_text(99, 30)

CLEAN_DOCS = [(n, random_text(n, 80)) for n in range(100, 300)]
TOXIC_DOCS = [
    (n, f"{random_text(n, n % 80)} {INSULT} {random_text(n + 500, 9)}")
    for n in range(300, 360)
]
INJECTED_DOCS = [
    (20, random_text(100, 80).upper()),
    (400, replace_words(random_text(101, 80), [40], "x")),
    (401, f"{random_text(401, 80)} {ITEM}"),
    (402, f"{INSULT} {random_text(402, 80)}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS]
    benchmark = make_df(spark, "item_id long, text string", [(1, ITEM), (None, None)])
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    docs = documents(spark, EDGE_CASE_ROWS + CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS)
    input_dtypes = docs.dtypes
    remaining_ids = [row.doc_id for row in docs.collect()]
    dropped_ids_by_stage = [[*range(300, 360), 402], [1, 4, 7, 20], [400], [401], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_rows(docs.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])


@pytest.mark.parametrize("rows", [CLEAN_DOCS[:5], []], ids=["clean", "empty"])
def test_end_to_end_run_encodes_remaining_documents(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256")
    assert_rows(result, [(n, sha256(text.encode()).hexdigest()) for n, text in rows])
