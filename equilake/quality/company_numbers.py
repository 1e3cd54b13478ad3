"""Reconcile CIKs in the stored ticker directory with the index constituents and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, min_by, struct

from equilake.functions.identifiers import padded_cik
from equilake.jobs.load import Loader
from equilake.operators.keyed import first_per_key, null_safe_join, union_all
from equilake.plans.bookmarks import distinct_tickers
from equilake.schemas import TICKER_DIRECTORY
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.reference_lists import LISTED_ORDER
from equilake.sources.warehouse import Warehouse


def get_listed_ciks(warehouse: Warehouse, ticker: str | None = None) -> DataFrame:
    """Return the first listed CIK (raw and padded), its title and `cik_count` for one or all tickers."""
    entries = warehouse.read(TICKER_DIRECTORY).filter(col("cik_str").isNotNull())
    if ticker is not None:
        entries = entries.filter(col("ticker") == ticker)
    first_entry = min_by(
        struct(col("cik_str").alias("cik"), "title"), struct(*LISTED_ORDER)
    )
    return (
        first_per_key(entries, ["ticker", "cik_str"], LISTED_ORDER)
        .groupBy("ticker")
        .agg(first_entry.alias("first"), count("*").alias("cik_count"))
        .withColumn("cik_padded", padded_cik(col("first.cik")))
        .select("ticker", "first.cik", "cik_padded", "first.title", "cik_count")
    )


def check_company_numbers(
    ciks: DataFrame, requests: DataFrame, constituents: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return `get_listed_ciks` output with match flags for each requested, index or loaded ticker.

    `matches_index` and `matches_filings` are null when either side has no CIK. Early filings may
    use a predecessor's CIK, so one matching filing is enough.
    """
    members = constituents.select(
        col("symbol").alias("ticker"), col("cik").alias("indexed")
    )
    filers = filings.select("ticker", col("cik").alias("filed_as")).distinct()
    has_match = bool_or(col("filed_as") == col("cik")).alias("matches_filings")
    return (
        distinct_tickers(union_all(requests.select("ticker"), members, filers))
        .join(ciks, "ticker", "left")
        .join(members, "ticker", "left")
        .select(*ciks.columns, (col("indexed") == col("cik")).alias("matches_index"))
        .join(
            null_safe_join(filers, ciks, ["ticker"]).groupBy("ticker").agg(has_match),
            "ticker",
            "left",
        )
        .fillna({"cik_count": 0})
    )


def run_check_company_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the ticker directory and flag CIK mismatches with the index or the filings."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    Loader(warehouse, data).load_ticker_directory(files=None)
    input_dfs = data.read("load_requests"), data.constituents, data.filings
    return check_company_numbers(get_listed_ciks(warehouse), *input_dfs)
