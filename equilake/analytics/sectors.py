"""Sector analytics for index constituents: revenue rollups, top companies and price indices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    desc,
    inline,
    lit,
    product,
    row_number,
    struct,
    when,
    year,
)

from equilake.analytics.closes import daily_returns
from equilake.analytics.periods import filter_statement_facts, item_report_struct
from equilake.operators.keyed import first_per_key, null_safe_join
from equilake.operators.ordering import middle_value, value_positions
from equilake.sources.data_folder import DataDir, DataFolder

UNKNOWN = "Unknown"


def get_ticker_sectors(constituents: DataFrame) -> DataFrame:
    """Return `ticker` and `sector` for constituents with a non-null sector."""
    sector_members = constituents.filter(F.col("sector").isNotNull())
    return sector_members.select(F.col("symbol").alias("ticker"), "sector")


def company_revenues(facts: DataFrame, constituents: DataFrame) -> DataFrame:
    """Return each company's `revenues` per `fiscal_year`, joined to its constituent attributes.

    Share classes report the same figures under one CIK, so they are deduplicated by keeping the
    minimum ticker.
    """
    revenues = (
        filter_statement_facts(facts, ["revenues"])
        .groupBy("ticker", year("end_date").alias("fiscal_year"))
        .agg(F.max(item_report_struct("revenues"))["val"].alias("revenues"))
    )
    members = constituents.select(
        F.col("symbol").alias("ticker"),
        "security_name",
        "sector",
        "sub_industry",
        "cik",
        when(F.col("cik").isNull(), F.col("symbol")).alias("unnumbered"),
    )
    dedup_keys = ["fiscal_year", "cik", "unnumbered"]
    return first_per_key(revenues.join(members, "ticker"), dedup_keys, ["ticker"]).drop(
        "unnumbered"
    )


def sector_revenue_rollup(facts: DataFrame, constituents: DataFrame) -> DataFrame:
    """Roll up yearly company count, total and median revenue by sub-industry, sector and index."""
    group_cols = ("sector", "sub_industry")

    def build_level(name: str, depth: int) -> Column:
        key_cols = [
            coalesce(col, lit(UNKNOWN)).alias(col) for col in group_cols[:depth]
        ]
        null_cols = [lit(None).cast("string").alias(col) for col in group_cols[depth:]]
        return struct(lit(name).alias("rollup_level"), *key_cols, *null_cols)

    levels = array(
        build_level("sub_industry", 2),
        build_level("sector", 1),
        build_level("index", 0),
    )
    exploded = company_revenues(facts, constituents).select(
        "fiscal_year", "revenues", inline(levels)
    )
    keys = ["fiscal_year", "rollup_level", *group_cols]
    return (
        value_positions(exploded, keys, "revenues")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("company_count"),
            F.sum(F.col("revenues") * F.col("frequency")).alias("total_revenues"),
            middle_value("revenues").alias("median_revenues"),
        )
    )


def sector_top_companies(
    facts: DataFrame, constituents: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` companies by revenue per sector and year, with their sector share."""
    keys = ["sector", "fiscal_year"]
    companies = company_revenues(facts, constituents).filter(
        F.col("sector").isNotNull() & (F.col("revenues") > 0)
    )
    # Spark pushes the row_number limit down to each partition before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("revenues"), "ticker")
    )
    top_companies = companies.withColumn("rank_no", rank).filter(
        F.col("rank_no") <= top_n
    )
    totals = companies.groupBy(*keys).agg(F.sum("revenues").alias("total"))
    return null_safe_join(top_companies, totals, keys).select(
        *keys,
        "rank_no",
        "ticker",
        "security_name",
        "revenues",
        (F.col("revenues") / F.col("total")).alias("sector_share"),
    )


def sector_price_index(prices: DataFrame, constituents: DataFrame) -> DataFrame:
    """Compound each sector's equal-weighted daily returns into a base-100 index."""
    returns = (
        daily_returns(prices)
        .join(get_ticker_sectors(constituents), "ticker")
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("member_count"), avg("daily_return").alias("mean_return"))
    )
    window = Window.partitionBy("sector").orderBy("trade_date")
    return returns.withColumn(
        "index_level", 100 * product(1 + F.col("mean_return")).over(window)
    )


def run_sector_revenue_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up yearly revenue from sub-industries to the whole index."""
    data = DataFolder(spark, data_dir)
    return sector_revenue_rollup(data.facts, data.constituents)


def run_sector_top_companies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank the top ten companies by revenue for each sector and year."""
    data = DataFolder(spark, data_dir)
    return sector_top_companies(data.facts, data.constituents)


def run_sector_price_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute an equal-weighted daily price index for each sector."""
    data = DataFolder(spark, data_dir)
    return sector_price_index(data.prices, data.constituents)
