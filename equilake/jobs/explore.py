"""Ad hoc SQL over the warehouse tables, and the main join of facts, prices and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from equilake.functions.dates import register_date_key_formatter
from equilake.jobs.load import Loader
from equilake.operators.keyed import skew_join, fits_one_task, find_hot_keys
from equilake.schemas import (
    FACTS,
    FILINGS,
    PRICES,
    VERSION,
    WAREHOUSE_TABLES,
    TableSpec,
)
from equilake.session import default_settings, forced_settings
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.table import listing_settings
from equilake.sources.warehouse import Warehouse

EXAMPLE_TICKER = "ZUVORA"

# Camel-case view and column aliases, for compatibility with queries that use those names.
_CAMEL_CASE_VIEWS = {
    "company_filings": "SEC_filings",
    "constituents": "spy500",
    "ticker_directory": "ticker_sec",
}
_CAMEL_CASE_COLUMNS = {
    "acceptance_date_time": "acceptanceDateTime",
    "accession_number": "accessionNumber",
    "adj_close": "adjClose",
    "cik_padded": "cik10D",
    "end_date": "end",
    "fact_label": "label",
    "file_number": "fileNumber",
    "file_url": "fileURL",
    "filing_date": "filingDate",
    "film_number": "filmNumber",
    "fin_type": "finType",
    "is_inline_xbrl": "isInlineXBRL",
    "is_xbrl": "isXBRL",
    "item_codes": "items",
    "month_mean_adj_close": "month_meanADJclose",
    "month_window": "monthWindow",
    "primary_doc_description": "primaryDocDescription",
    "primary_document": "primaryDocument",
    "quarter_mean_adj_close": "quarter_meanADJclose",
    "report_date": "reportDate",
    "sector": "GICS_Sector",
    "security_name": "Security",
    "size_bytes": "size",
    "start_date": "start",
    "sub_industry": "GICS_Sub_Industry",
    "year_month_day": "yearMonthDay",
}

# Sampling this fraction of the facts is enough to detect hot keys.
_KEY_SAMPLE = 0.1

SECTOR_OVERVIEW = """
WITH facts AS (SELECT ticker, count(*) AS n FROM company_facts GROUP BY ticker),
     filings AS (SELECT ticker, count(*) AS n FROM company_filings GROUP BY ticker),
     prices AS (SELECT ticker, count(*) AS n FROM stock_prices GROUP BY ticker),
     listed AS (SELECT DISTINCT ticker FROM ticker_directory)
SELECT coalesce(member.sector, 'Unknown') AS sector,
       count(*) AS members,
       count(listed.ticker) AS members_in_directory,
       coalesce(sum(facts.n), 0) AS fact_rows,
       coalesce(sum(filings.n), 0) AS filing_rows,
       coalesce(sum(prices.n), 0) AS price_rows
FROM constituents AS member
LEFT JOIN listed ON listed.ticker = member.symbol
LEFT JOIN facts ON facts.ticker = member.symbol
LEFT JOIN filings ON filings.ticker = member.symbol
LEFT JOIN prices ON prices.ticker = member.symbol
GROUP BY 1
"""


def register_views(
    warehouse: Warehouse, *table_names: str, camel_case: bool = False
) -> None:
    """Register the current contents of the given tables (default: all five) as temporary views.

    Also registers the SQL function `format_date_key`, which converts yyyyMMdd to yyyy-MM-dd. With
    `camel_case`, views and columns use their camel-case aliases and the function is `formatTime`.
    """
    for name in table_names or WAREHOUSE_TABLES:
        df = warehouse.read(name)
        if camel_case:
            df = df.withColumnsRenamed(_CAMEL_CASE_COLUMNS)
            name = _CAMEL_CASE_VIEWS.get(name, name)
        df.createOrReplaceTempView(name)
    register_date_key_formatter(
        warehouse.spark, "formatTime" if camel_case else "format_date_key"
    )


def sql(spark: SparkSession, query: str, **parameters: object) -> DataFrame:
    """Run a SQL query with named `:parameters`.

    Tables can be referenced by path, as parquet.`path`. Partition column type inference is
    disabled so that Spark does not read a ticker such as 0010 as the number 10.
    """
    no_inference_conf = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    with forced_settings(spark, no_inference_conf), default_settings(
        spark, listing_settings(spark)
    ):
        return spark.sql(query, args=parameters)


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows for inspection."""
    return df.limit(num_rows)


def facts_prices_filings(warehouse: Warehouse, ticker: str | None = None) -> DataFrame:
    """Join each fact with its same-day share price and filing URL.

    Facts missing a price or a filing are dropped, and duplicate rows fan out. If `ticker` is given,
    only one partition of each table is read. Skewed date and filing keys are split across tasks.
    """
    price_keys = ["ticker", "year_month_day"]
    filing_keys = ["ticker", "accession_number"]

    def read_table(
        spec: TableSpec, join_keys: list[str], *value_cols: str
    ) -> DataFrame:
        table = warehouse.table(spec)
        df = table.read() if ticker is None else table.read_partition(ticker)
        return df.select(*join_keys, *value_cols)

    facts = read_table(FACTS, price_keys, "accession_number", "fin_type", "val")
    prices = read_table(PRICES, price_keys, "adj_close").dropna(subset=price_keys)
    filings = read_table(FILINGS, filing_keys, "file_url").dropna(subset=filing_keys)
    if fits_one_task(facts):
        joined = facts.join(prices, price_keys).join(filings, filing_keys)
    else:
        sample = facts.sample(_KEY_SAMPLE, seed=0)
        hot_keys = find_hot_keys(
            sample, price_keys, filing_keys, weight=lit(1 / _KEY_SAMPLE)
        )
        joined = skew_join(
            skew_join(facts, prices, price_keys, hot=hot_keys),
            filings,
            filing_keys,
            hot=hot_keys,
        )
    return joined.select(
        "ticker", "fin_type", "val", "adj_close", "file_url", "year_month_day"
    )


def read_ticker_facts(warehouse: Warehouse, ticker: str) -> DataFrame:
    """Read one ticker's facts by querying the table path in SQL, as an external reader would."""
    table = warehouse.table(FACTS)
    # Path-based SQL cannot read a directory with no files or an empty-string ticker.
    if not (table.has_files() and ticker):
        return table.read_partition(ticker)
    layout = table.layout()
    escaped_path = table.path.replace("`", "``")
    parquet_df = sql(warehouse.spark, f"SELECT * FROM parquet.`{escaped_path}`")
    partition_df = parquet_df.filter(
        col(layout.column) == layout.folder_value(lit(ticker))
    )
    facts = table.with_archived(partition_df.select(*FACTS.schema.names))
    return facts.filter(col("ticker") == ticker)


def run_facts_prices_filings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join every reported fact with its same-day share price and filing URL."""
    return facts_prices_filings(
        DataFolder(spark, data_dir).as_warehouse(FACTS, FILINGS, PRICES)
    )


def run_facts_prices_filings_one_ticker(
    spark: SparkSession, data_dir: DataDir, ticker: str = EXAMPLE_TICKER
) -> DataFrame:
    """Join one ticker's facts with their share prices and filing URLs."""
    warehouse = DataFolder(spark, data_dir).as_warehouse(FACTS, FILINGS, PRICES)
    return facts_prices_filings(warehouse, ticker)


def run_ticker_facts_scan(
    spark: SparkSession, data_dir: DataDir, ticker: str = EXAMPLE_TICKER
) -> DataFrame:
    """Write all facts partitioned by ticker, and read one ticker back by path."""
    warehouse = Warehouse.scratch(spark, archive=DataFolder(spark, data_dir))
    warehouse.table(FACTS).adopt_archive()
    return read_ticker_facts(warehouse, ticker).drop(VERSION)


def run_adhoc_sql_over_tables(
    spark: SparkSession, data_dir: DataDir, query: str = SECTOR_OVERVIEW
) -> DataFrame:
    """Run a SQL query against views of all five tables (default: row counts by sector)."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, archive=data)
    Loader(warehouse, data).load_ticker_directory()
    register_views(warehouse)
    return sql(spark, query)
