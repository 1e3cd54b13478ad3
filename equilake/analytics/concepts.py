"""Metadata, coverage and value distributions of reported concepts across all companies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    percentile_approx,
    struct,
)

from equilake.functions.dates import real_date
from equilake.functions.numbers import is_finite
from equilake.operators.columns import evaluate_once
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder

_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_DISTINCT_COUNT_RSD = 0.02


def concept_catalog(facts: DataFrame) -> DataFrame:
    """Return each concept's label, description, usage counts and date range.

    The label and description are those used by the most companies.
    """
    usage = materialize(
        facts.withColumn("end_date", real_date(col("end_date")))
        .groupBy("fin_type", "ticker", "fact_label", "description")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col("start_date").isNull()).alias("instant_rows"),
            F.min("end_date").alias("first_end"),
            F.max("end_date").alias("last_end"),
        )
    )

    def get_most_frequent(col_name: str, *extra_aggs: Column) -> DataFrame:
        grouped = usage.filter(col(col_name).isNotNull()).groupBy("fin_type", col_name)
        most_frequent = F.min(struct(-col("tickers"), col_name))[col_name].alias(
            col_name
        )
        ticker_counts = grouped.agg(count_distinct("ticker").alias("tickers"))
        return ticker_counts.groupBy("fin_type").agg(most_frequent, *extra_aggs)

    totals = usage.groupBy("fin_type").agg(
        count_distinct("ticker").alias("ticker_count"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("instant_rows").alias("instant_rows"),
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
    )
    labels = get_most_frequent("fact_label", count("*").alias("label_variants"))
    return (
        totals.join(labels, "fin_type", "left")
        .join(get_most_frequent("description"), "fin_type", "left")
        .select(
            "fin_type",
            "fact_label",
            "description",
            "label_variants",
            *totals.columns[1:],
        )
        .fillna({"label_variants": 0})
    )


def approx_concept_quantiles(facts: DataFrame) -> DataFrame:
    """Compute exact count and range and approximate percentiles per concept and period-end year."""
    finite_facts = facts.filter(is_finite(col("val")))
    percentiles = percentile_approx(
        "val", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        evaluate_once(finite_facts, end_year=F.year(real_date(col("end_date"))))
        .filter(col("end_year").isNotNull())
        .groupBy("fin_type", "end_year")
        .agg(
            count("*").alias("value_count"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_concept_reach(facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct companies and filings per concept and filing year.

    Each concept also gets an 'all' rollup across years. The estimates use HyperLogLog++, which is
    unaffected by duplicates and row order.
    """
    year = real_date(col("filed")).cast("string").substr(1, 4)
    return (
        evaluate_once(facts, year=year)
        .filter(col("year").isNotNull())
        .withColumn("filed_year", explode(array("year", lit("all"))))
        .groupBy("fin_type", "filed_year")
        .agg(
            count("*").alias("fact_rows"),
            approx_count_distinct("ticker", _DISTINCT_COUNT_RSD).alias(
                "approx_tickers"
            ),
            approx_count_distinct("accession_number", _DISTINCT_COUNT_RSD).alias(
                "approx_filings"
            ),
        )
    )


def run_concept_catalog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the catalog of reported concepts."""
    return concept_catalog(DataFolder(spark, data_dir).facts)


def run_approx_concept_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each concept's annual value distribution, for benchmarking individual companies."""
    return approx_concept_quantiles(DataFolder(spark, data_dir).facts)


def run_approx_concept_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate how many companies and filings use each concept."""
    return approx_concept_reach(DataFolder(spark, data_dir).facts)
