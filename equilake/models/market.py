"""Market-wide models: fair value regression, company clustering and common return factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    date_from_unix_date,
    least,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
)

from equilake.analytics.closes import return_series
from equilake.analytics.periods import pivot_statements
from equilake.analytics.sectors import get_ticker_sectors
from equilake.analytics.valuation import with_quarter_mean_close
from equilake.operators.clustering import with_clusters
from equilake.operators.columns import evaluate_once
from equilake.operators.factors import leading_factors
from equilake.operators.keyed import null_safe_join, last_per_key
from equilake.operators.ordering import value_positions
from equilake.operators.regression import with_fitted_values
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder

# Clustering features, mapped to the (numerator, denominator) of the ratio that each one ranks.
_PROFILE_RATIOS = {
    "margin_rank": ("net_income", "revenues"),
    "intensity_rank": ("assets", "revenues"),
    "leverage_rank": ("liabilities", "assets"),
}


def market_value_model(
    facts: DataFrame, prices: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Return the actual and fitted log market value for each company and year.

    The model is a per-sector least squares regression on log revenues and log assets. A company
    above its fitted value trades at a premium.
    """
    line_items = ["revenues", "assets", "shares_outstanding"]
    statements = (
        pivot_statements(facts, line_items).dropna().filter(least(*line_items) > 0)
    )
    market_value = col("quarter_mean_close") * col("shares_outstanding")
    observations = (
        with_quarter_mean_close(statements, prices)
        .join(get_ticker_sectors(constituents), "ticker")
        .select(
            "ticker",
            "end_date",
            "sector",
            log(market_value).alias("log_market_value"),
            log("revenues").alias("log_revenues"),
            log("assets").alias("log_assets"),
        )
    )
    feature_cols = ["log_revenues", "log_assets"]
    return with_fitted_values(
        observations,
        ["sector"],
        "log_market_value",
        feature_cols,
        "fitted_log_market_value",
    ).drop(*feature_cols)


def cluster_companies(facts: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster companies by margin, asset intensity and leverage in their latest full year.

    Each ratio is converted to a percentile rank so that outliers get no extra weight.
    """
    statements = pivot_statements(
        facts, ["revenues", "net_income", "assets", "liabilities"]
    ).dropna()
    latest = last_per_key(
        statements.filter(least("revenues", "assets") > 0), ["ticker"], ["end_date"]
    )
    keys = ["ticker", "end_date"]
    wide = latest.withColumns(
        {name: try_divide(*cols) for name, cols in _PROFILE_RATIOS.items()}
    )
    ratios = materialize(wide.unpivot(keys, list(_PROFILE_RATIOS), "measure", "ratio"))
    percentile_ranks = value_positions(ratios, ["measure"], "ratio").select(
        "measure", "ratio", (col("position") / col("group_size")).alias("share")
    )
    profiles = (
        null_safe_join(ratios, percentile_ranks, ["measure", "ratio"])
        .groupBy(*keys)
        .pivot("measure", list(_PROFILE_RATIOS))
        .max("share")
    )
    return with_clusters(
        materialize(profiles), list(_PROFILE_RATIOS), num_clusters, "cluster_no"
    )


def return_factors(prices: DataFrame, num_factors: int = 5) -> DataFrame:
    """Compute the principal components of per-ticker demeaned returns, as daily time series."""
    values = col("values")
    raw_mean = aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(
        values
    )
    # A constant series must demean to exactly zero, or its rounding error would appear as a factor.
    mean = when(array_min(values) < array_max(values), raw_mean).otherwise(values[0])
    demeaned = evaluate_once(return_series(prices), mean=mean).withColumn(
        "values", transform(values, lambda value: value - col("mean"))
    )
    factors = leading_factors(demeaned, num_factors).withColumn(
        "day", date_from_unix_date("day")
    )
    return factors.withColumnRenamed("day", "trade_date")


def run_market_value_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each company's market value with the value implied by its sector and fundamentals."""
    data = DataFolder(spark, data_dir)
    return market_value_model(data.facts, data.prices, data.constituents)


def run_cluster_companies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group companies into eight clusters by financial profile."""
    return cluster_companies(DataFolder(spark, data_dir).facts)


def run_return_factors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the top five statistical factors from daily returns."""
    return return_factors(DataFolder(spark, data_dir).prices)
