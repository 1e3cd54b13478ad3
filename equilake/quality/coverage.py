"""Completeness checks: load coverage, facts dropped by the main join, and constituent changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from equilake.functions.dates import to_date_key, parse_date_key
from equilake.operators.keyed import first_per_key, null_safe_join, union_all
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import fact_day, filing_day
from equilake.sources.reference_lists import LISTED_ORDER, parse_index_members

_TRACKED_MEMBER_COLUMNS = (
    "security_name",
    "sector",
    "sub_industry",
    "headquarters_location",
)


def load_coverage(
    constituents: DataFrame, facts: DataFrame, filings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return index membership, row counts, latest dates and load state for each known ticker."""
    count_cols = ("fact_rows", "filing_rows", "price_rows")
    summaries = union_all(
        constituents.select(
            col("symbol").alias("ticker"), lit(True).alias("is_member")
        ),
        facts.groupBy("ticker").agg(count("*").alias("fact_rows")),
        filings.groupBy("ticker").agg(
            count("*").alias("filing_rows"),
            F.max(filing_day()).alias("last_filing_day"),
        ),
        prices.groupBy("ticker").agg(
            count("*").alias("price_rows"),
            F.max(parse_date_key(col("year_month_day"))).alias("last_price_day"),
        ),
    )
    metric_cols = ("is_member", *count_cols, "last_filing_day", "last_price_day")
    state = when(least(*count_cols) > 0, "complete").when(
        greatest(*count_cols) > 0, "partial"
    )
    return (
        summaries.groupBy("ticker")
        .agg(*[F.max(name).alias(name) for name in metric_cols])
        .fillna({"is_member": False, **dict.fromkeys(count_cols, 0)})
        .withColumn("load_state", state.otherwise("not_loaded"))
    )


def facts_lost_by_join(
    facts: DataFrame, prices: DataFrame, filings: DataFrame
) -> DataFrame:
    """Count, per ticker, the facts that join and those missing a date, same-day price or filing.

    A fact can be missing both a filing and a date or price, so the counts may not sum to the total.
    """
    fact_counts = facts.groupBy(
        "ticker", "accession_number", to_date_key(fact_day()).alias("year_month_day")
    ).count()
    for flag, df, join_key in (
        ("has_price", prices, "year_month_day"),
        ("has_filing", filings, "accession_number"),
    ):
        existing_keys = (
            df.select("ticker", join_key).distinct().withColumn(flag, lit(True))
        )
        fact_counts = null_safe_join(
            fact_counts, existing_keys, ["ticker", join_key], "left"
        ).fillna({flag: False})

    def count_facts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    has_date = col("year_month_day").isNotNull()
    return fact_counts.groupBy("ticker").agg(
        F.sum("count").alias("fact_rows"),
        count_facts_where(~has_date).alias("no_day"),
        count_facts_where(has_date & ~col("has_price")).alias("no_price"),
        count_facts_where(~col("has_filing")).alias("no_filing"),
        count_facts_where(has_date & col("has_price") & col("has_filing")).alias(
            "joined"
        ),
    )


def constituent_changes(incoming: DataFrame, constituents: DataFrame) -> DataFrame:
    """Return the constituents added, removed or changed by the `incoming` index page rows."""
    tracked_cols = _TRACKED_MEMBER_COLUMNS
    valid_rows = incoming.filter(col("symbol").isNotNull()).select(
        "symbol", *tracked_cols, *LISTED_ORDER
    )
    deduplicated = first_per_key(valid_rows, ["symbol"], LISTED_ORDER)
    joined = deduplicated.select("symbol", struct(*tracked_cols).alias("new")).join(
        constituents.select("symbol", struct(*tracked_cols).alias("old")),
        "symbol",
        "full",
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    changed_cols = [
        when(~col("old")[c].eqNullSafe(col("new")[c]), c) for c in tracked_cols
    ]
    return joined.select(
        "symbol",
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        col("old.sector").alias("old_sector"),
        col("new.sector").alias("new_sector"),
    ).filter(col("change_type").isNotNull())


def run_load_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report load coverage for each ticker."""
    data = DataFolder(spark, data_dir)
    return load_coverage(data.constituents, data.facts, data.filings, data.prices)


def run_facts_lost_by_join(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the facts dropped by the join with prices and filings, by reason."""
    data = DataFolder(spark, data_dir)
    return facts_lost_by_join(data.facts, data.prices, data.filings)


def run_constituent_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview how loading the landed index pages would change the constituents table."""
    data = DataFolder(spark, data_dir)
    return constituent_changes(
        parse_index_members(data.read("reference_files")), data.constituents
    )
