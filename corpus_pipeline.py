"""Prepare a text corpus for training: filter it, deduplicate it, decontaminate it and encode it.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages except the last return a subset of their input rows,
preserving values and schema. Every stage handles nulls in any column, texts of any length and empty
input. Null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from equilake.llm.bpe import round_trip
from equilake.llm.corpus import read_documents, read_table
from equilake.llm.decontamination import drop_contaminated
from equilake.llm.exact_dedup import drop_exact_duplicates
from equilake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from equilake.llm.toxicity import drop_toxic, train_toxicity_model
from equilake.session import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scored as toxic.

    Empty texts are kept. Nothing is dropped unless the labels cover both classes.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including empty ones, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of similar texts.

    Texts without words and rows with a null id never match. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id and token ids, with digests of the token ids and the decoded text."""
    return round_trip(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
