"""Fact quality checks: unbalanced balance sheets and values reported in the wrong unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from equilake.analytics.periods import INSTANT_ITEMS
from equilake.functions.dates import real_date
from equilake.functions.numbers import is_finite
from equilake.operators.keyed import null_safe_join
from equilake.operators.ordering import exact_median
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder


def balance_sheet_breaks(facts: DataFrame) -> DataFrame:
    """Return balance sheets where liabilities plus equity differ from assets by more than 0.1%.

    Each filing is checked independently. Sheets missing any of the three values are skipped.
    """
    concepts = {
        item: INSTANT_ITEMS[item] for item in ("assets", "liabilities", "equity")
    }
    agg_exprs = [
        F.max(when(col("fin_type") == concept, col("val"))).alias(item)
        for item, concept in concepts.items()
    ]
    return (
        facts.filter(
            col("fin_type").isin(*concepts.values()) & col("start_date").isNull()
        )
        .filter(is_finite(col("val")) & real_date(col("end_date")).isNotNull())
        .groupBy("ticker", "accession_number", "end_date")
        .agg(*agg_exprs)
        .withColumn("gap", col("assets") - (col("liabilities") + col("equity")))
        .filter(F.abs("gap") > F.abs("assets") / 1000)
    )


def fact_scale_outliers(
    facts: DataFrame, min_ratio: float = 100, min_facts: int = 8
) -> DataFrame:
    """Return facts at least `min_ratio` times the median magnitude for their ticker and concept."""
    group_keys = ["ticker", "fin_type"]
    nonzero_facts = facts.filter(is_finite(col("val")) & (col("val") != 0)).select(
        *group_keys,
        "accession_number",
        "start_date",
        "end_date",
        "val",
        F.abs("val").alias("size")
    )
    # Skip sorting groups with max/min below `min_ratio`: median >= min, so they have no outliers.
    spread = try_divide(F.max("size"), F.min("size")).alias("spread")
    candidate_groups = (
        nonzero_facts.groupBy(*group_keys)
        .agg(spread)
        .filter(col("spread") >= min_ratio)
    )
    candidates = materialize(
        null_safe_join(
            nonzero_facts, candidate_groups, group_keys, "left_semi"
        ).distinct()
    )

    eligible_groups = (
        candidates.groupBy(*group_keys).count().filter(col("count") >= min_facts)
    )
    medians = exact_median(candidates, group_keys, "size", "typical_val").join(
        eligible_groups, group_keys
    )
    return (
        null_safe_join(candidates, medians, group_keys)
        .withColumn("ratio", try_divide("size", "typical_val"))
        .filter(col("ratio") >= min_ratio)
        .drop("size", "count")
    )


def run_balance_sheet_breaks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find balance sheets whose assets differ from liabilities plus equity."""
    return balance_sheet_breaks(DataFolder(spark, data_dir).facts)


def run_fact_scale_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag facts at least 100 times their median magnitude, which suggests a unit error."""
    return fact_scale_outliers(DataFolder(spark, data_dir).facts)
