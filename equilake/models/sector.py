"""Predict a company's sector from the concepts that it reports.

The model is multinomial naive Bayes, which depends only on counts. Subtracting a company's own
counts therefore gives exactly the model trained without it, so every labelled company gets a
leave-one-out prediction from a single aggregation without refitting. A company's share classes
report the same concepts, so they are held out together.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    log,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from equilake.operators.keyed import skew_join, null_safe_join, union_all
from equilake.session import materialize, new_scratch_path
from equilake.sources.data_folder import DataDir, DataFolder

logger = logging.getLogger(__name__)

SMOOTHING = 0.2
# Sum log-likelihood terms in fixed point (millionths), so that row order can't decide a near tie.
_EVIDENCE_UNIT = 1e-6


def predict_sector(facts: DataFrame, constituents: DataFrame) -> DataFrame:
    """Return the `known_sector` and leave-one-out `predicted_sector` for each ticker in `facts`."""
    features = materialize(facts.select("ticker", "fin_type").distinct())
    labels = constituents.select(
        col("symbol").alias("ticker"), col("sector").alias("known_sector"), "cik"
    )
    tickers = materialize(
        features.groupBy("ticker")
        .agg(count("*").alias("concepts"))
        .join(labels, "ticker", "left")
        .withColumn("company", struct("cik", when(col("cik").isNull(), col("ticker"))))
    )
    vocab_size = features.select("fin_type").distinct().count()
    # Add a null sentinel concept to every ticker; its counts are the sector totals.
    ticker_concepts = materialize(
        features.unionByName(tickers.select("ticker"), allowMissingColumns=True).join(
            tickers, "ticker"
        )
    )

    def get_sector_total(count_col: str) -> Column:
        return F.max(when(col("fin_type").isNull(), col(count_col)))

    # A concept that no other company in the sector reports contributes zero, so it needs no row.
    weight = floor(log1p(col("users") / SMOOTHING) / _EVIDENCE_UNIT)
    concept_score = (
        F.sum(when(col("fin_type").isNotNull(), weight).otherwise(0)) * _EVIDENCE_UNIT
    )
    log_normalizer = F.max("concepts") * log(
        get_sector_total("uses") + SMOOTHING * vocab_size
    )
    predictions = (
        _leave_one_out_counts(ticker_concepts)
        .groupBy("ticker", "sector")
        .agg(
            (log(get_sector_total("users")) + concept_score - log_normalizer).alias(
                "score"
            )
        )
        .groupBy("ticker")
        .agg(F.max(struct("score", "sector"))["sector"].alias("predicted_sector"))
    )
    return tickers.select("ticker", "known_sector").join(predictions, "ticker", "left")


def held_out_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the number of `labelled` tickers and their prediction accuracy, grouped by `keys`."""
    correct = col("predicted_sector").eqNullSafe(col("known_sector")).cast("double")
    labelled = predictions.filter(col("known_sector").isNotNull())
    return labelled.groupBy(*keys).agg(
        count("*").alias("labelled"), avg(correct).alias("accuracy")
    )


def _leave_one_out_counts(ticker_concepts: DataFrame) -> DataFrame:
    """Compute counts per ticker, reported concept and `sector`, excluding the ticker's own company.

    `users` is the number of tickers in the sector that report the concept, and `uses` is the sum of
    those tickers' concept counts. Rows with zero counts are omitted.
    """
    labelled = ticker_concepts.filter(col("known_sector").isNotNull())
    counts = struct(count("*").alias("users"), F.sum("concepts").alias("uses")).alias(
        "all"
    )
    sector_counts = labelled.groupBy(
        "fin_type", col("known_sector").alias("sector")
    ).agg(counts)
    company_counts = (
        labelled.groupBy("company", "fin_type", "known_sector")
        .agg(counts)
        .groupBy("company", "fin_type")
        .agg(map_from_entries(collect_list(struct("known_sector", "all"))).alias("own"))
    )
    with_counts = null_safe_join(
        ticker_concepts, company_counts, ["company", "fin_type"], "left"
    )
    joined = skew_join(with_counts, sector_counts, ["fin_type"], spread=col("ticker"))
    adjusted_counts = {
        field: col("all")[field] - zeroifnull(try_element_at("own", "sector")[field])
        for field in ("users", "uses")
    }
    return joined.withColumns(adjusted_counts).filter(col("users") > 0)


def run_predict_sector(
    spark: SparkSession, data_dir: DataDir, report_path: str | None = None
) -> DataFrame:
    """Predict every company's sector from its facts, and report the held-out accuracy.

    The accuracy is logged and written as Parquet to `report_path`, or a new scratch path by default.
    """
    data = DataFolder(spark, data_dir)
    report_path = report_path or new_scratch_path(spark)
    predictions = materialize(predict_sector(data.facts, data.constituents))
    held_out_accuracy(predictions).write.parquet(report_path)
    logger.info(
        "Held-out sectors: %s, kept in %s",
        spark.read.parquet(report_path).first(),
        report_path,
    )
    return predictions


def run_sector_accuracy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the held-out prediction accuracy, per sector and overall."""
    data = DataFolder(spark, data_dir)
    predictions = materialize(predict_sector(data.facts, data.constituents))
    overall = held_out_accuracy(predictions).filter("labelled > 0")
    return union_all(held_out_accuracy(predictions, "known_sector"), overall)
