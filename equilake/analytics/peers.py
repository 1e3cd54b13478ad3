"""Company peer groups based on shared CIKs, return correlation and reported concepts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    sha2,
    size,
    sort_array,
    to_json,
)

from equilake.analytics.closes import return_series
from equilake.operators.components import with_components
from equilake.operators.correlation import (
    top_correlated_peers,
    correlated_pairs,
    correlation_links,
)
from equilake.operators.keyed import skew_join, null_safe_join, union_all
from equilake.operators.set_similarity import similar_sets
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder


def company_identity_groups(constituents: DataFrame, *filings: DataFrame) -> DataFrame:
    """Group tickers into connected components linked by shared CIKs.

    Share classes have the same CIK, a renamed company keeps its CIK, and early filings may use a
    predecessor's. Each group is identified by its minimum ticker.
    """
    members = constituents.select(
        col("symbol").alias("ticker"), col("cik").cast("long")
    )
    filers = [df.select("ticker", "cik") for df in filings]
    ticker_ciks = materialize(union_all(members, *filers).distinct())
    known_ciks = ticker_ciks.filter(col("cik").isNotNull())
    # Link each ticker to its CIK's minimum ticker to avoid generating all pairwise edges.
    min_tickers = known_ciks.groupBy("cik").agg(F.min("ticker").alias("target"))
    edges = null_safe_join(
        known_ciks.withColumnRenamed("ticker", "source"), min_tickers, ["cik"]
    )

    groups = with_components(
        ticker_ciks.select("ticker").distinct(), edges, "ticker"
    ).toDF("ticker", "group_ticker", "ticker_count")
    cik_counts = (
        groups.join(min_tickers.withColumnRenamed("target", "ticker"), "ticker")
        .groupBy("group_ticker")
        .agg(count("*").alias("cik_count"))
    )
    return null_safe_join(groups, cik_counts, ["group_ticker"], "left").fillna(
        {"cik_count": 0}
    )


def _return_series_by_group(
    group_col: str, prices: DataFrame, constituents: DataFrame, min_days: int
) -> DataFrame:
    members = constituents.select(
        col("symbol").alias("ticker"), col(group_col).alias("peer_group")
    )
    series = return_series(prices).filter(size("days") >= min_days)
    return materialize(series.join(members.dropna(), "ticker"))


def peer_return_correlations(
    prices: DataFrame, constituents: DataFrame, min_days: int = 60
) -> DataFrame:
    """Correlate daily returns for sub-industry peers that overlap by at least `min_days` days."""
    series = _return_series_by_group("sub_industry", prices, constituents, min_days)
    return correlated_pairs(series, min_days).withColumnRenamed(
        "peer_group", "sub_industry"
    )


def closest_peers(
    prices: DataFrame, constituents: DataFrame, top_n: int = 5, min_days: int = 60
) -> DataFrame:
    """Return each constituent's `top_n` sector peers, ranked by daily return correlation."""
    return top_correlated_peers(
        _return_series_by_group("sector", prices, constituents, min_days),
        min_days,
        top_n,
    )


def comovement_groups(
    prices: DataFrame,
    constituents: DataFrame,
    min_days: int = 120,
    threshold: float = 0.7,
) -> DataFrame:
    """Group each sector's constituents into connected components by return correlation.

    Two constituents share an edge if their correlation is at least `threshold` over at least
    `min_days` overlapping days.
    """
    series = _return_series_by_group("sector", prices, constituents, min_days)
    links = materialize(correlation_links(series, min_days, threshold))
    members = series.select("ticker", col("peer_group").alias("sector"))
    edges = links.select(col("ticker").alias("source"), col("anchor").alias("target"))
    degrees = links.groupBy("ticker").agg(F.sum("link_count").alias("link_count"))
    return (
        with_components(members, edges, "ticker")
        .withColumnsRenamed(
            {"component": "group_ticker", "component_size": "group_size"}
        )
        .join(degrees, "ticker", "left")
        .fillna({"link_count": 0})
    )


def find_similar_concept_sets(facts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find ticker pairs whose concept sets have a Jaccard similarity of at least `threshold`."""
    pairs = similar_sets(facts, "ticker", "fin_type", threshold)
    return pairs.toDF("ticker_a", "ticker_b", "shared_concepts", "jaccard")


def group_identical_concept_sets(facts: DataFrame) -> DataFrame:
    """Group tickers with identical concept sets, returning each one's group and `concept_count`.

    Each group is identified by its minimum ticker. Unlike pairwise output, the result grows
    linearly with the number of tickers.
    """
    concepts = sort_array(collect_set("fin_type"))
    digest = sha2(to_json(concepts), 256).alias("set")
    sets = materialize(
        facts.groupBy("ticker").agg(digest, size(concepts).alias("concept_count"))
    )
    groups = sets.groupBy("set").agg(
        F.min("ticker").alias("group_ticker"), count("*").alias("group_size")
    )
    return skew_join(sets, groups, ["set"], spread=col("ticker")).drop("set")


def run_company_identity_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group tickers that belong to the same company."""
    data = DataFolder(spark, data_dir)
    return company_identity_groups(
        data.constituents, data.filings, data.read("filing_updates")
    )


def run_peer_return_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate the daily returns of companies in the same sub-industry."""
    data = DataFolder(spark, data_dir)
    return peer_return_correlations(data.prices, data.constituents)


def run_comovement_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group companies with strongly correlated returns within each sector."""
    data = DataFolder(spark, data_dir)
    return comovement_groups(data.prices, data.constituents)


def run_similar_reporters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find candidate peers that report similar sets of concepts."""
    return find_similar_concept_sets(DataFolder(spark, data_dir).facts)


def run_closest_peers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each company's top five sector peers by return correlation."""
    data = DataFolder(spark, data_dir)
    return closest_peers(data.prices, data.constituents)


def run_equal_reporters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group the companies that report exactly the same concepts."""
    return group_identical_concept_sets(DataFolder(spark, data_dir).facts)
