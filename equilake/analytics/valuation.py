"""Valuation analytics on fundamentals and prices: as-of joins, panels, ratios and a backtest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    year,
)

from equilake.analytics.closes import (
    daily_closes,
    ticker_date_window,
    quarterly_mean_closes,
)
from equilake.analytics.periods import (
    VERSION_ORDER_COLUMNS,
    QUARTER_DAYS,
    valid_facts,
    filter_statement_facts,
    period_days,
    item_report_struct,
    pivot_statements,
)
from equilake.analytics.prices import monthly_closes
from equilake.analytics.sectors import get_ticker_sectors
from equilake.functions.numbers import pearson, divide_if_positive
from equilake.operators.as_of import with_max_as_of
from equilake.operators.keyed import null_safe_join
from equilake.operators.ordering import exact_median, with_position
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import fact_day

_MIN_QUARTERS_FOR_CORRELATION = 6
_QUINTILES = 5


def facts_with_asof_price(
    facts: DataFrame, prices: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Left join each fact to the latest close on or up to `max_age_days` before its date.

    Closes are forward-filled across gaps, mostly weekends. The facts, by far the larger side,
    then need only one equi-join and no sort by ticker.
    """
    valid_through = least(
        date_add("trade_date", max_age_days),
        date_sub(lead("trade_date").over(ticker_date_window()), 1),
    )
    filled_closes = (
        daily_closes(prices)
        .withColumn("days", datediff(valid_through, "trade_date"))
        .withColumn("age", explode(sequence(lit(0), "days")))
        .select(
            "ticker",
            date_add("trade_date", "age").alias("fact_day"),
            col("trade_date").alias("price_day"),
            "close_price",
        )
    )
    dated_facts = facts.select(
        "ticker", "fin_type", "accession_number", "val", fact_day().alias("fact_day")
    )
    return null_safe_join(dated_facts, filled_closes, ["ticker", "fact_day"], "left")


def with_asof_fundamentals(
    df: DataFrame, date_col: str, facts: DataFrame, items: Sequence[str]
) -> DataFrame:
    """Add the value of each of `items` for the latest period filed strictly before `date_col`.

    `df` must have one row per ticker and date.
    """
    published = filter_statement_facts(facts, items).withColumn(
        date_col, date_add("filed", 1)
    )
    reports = {item: item_report_struct(item) for item in items}
    joined = with_max_as_of(df, published, ["ticker"], date_col, reports)
    return joined.withColumns({item: col(item)["val"] for item in items})


def point_in_time_fundamentals(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Join month-end closes to the fundamentals public at the time, avoiding look-ahead bias."""
    month_ends = monthly_closes(prices).select(
        "ticker",
        col("last_day").alias("as_of_day"),
        col("last_close").alias("close_price"),
    )
    items = ["revenues", "net_income", "equity", "shares_outstanding"]
    panel = with_asof_fundamentals(month_ends, "as_of_day", facts, items)
    return panel.withColumn(
        "market_value", col("close_price") * col("shares_outstanding")
    )


def with_quarter_mean_close(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ticker's mean close for the calendar quarter of `end_date`; drop unmatched rows."""
    with_quarter = df.withColumn("quarter", trunc("end_date", "quarter"))
    return null_safe_join(
        with_quarter, quarterly_mean_closes(prices), ["ticker", "quarter"]
    ).drop("quarter")


def price_earnings_ratios(
    facts: DataFrame, prices: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Compute the P/E ratio per ticker and fiscal year, along with that year's sector median."""
    eps_with_price = with_quarter_mean_close(
        pivot_statements(facts, ["earnings_per_share"]), prices
    )
    pe_ratio = divide_if_positive(col("quarter_mean_close"), col("earnings_per_share"))
    ratios = materialize(
        eps_with_price.withColumn("price_earnings", pe_ratio)
        .join(get_ticker_sectors(constituents), "ticker", "left")
        .withColumn("year", year("end_date"))
    )
    keys = ["sector", "year"]
    ratios_with_sector = ratios.filter(col("sector").isNotNull())
    medians = exact_median(ratios_with_sector, keys, "price_earnings", "sector_median")
    return null_safe_join(ratios, medians, keys, "left").drop("year")


def concept_price_correlations(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Correlate quarterly values with the quarterly mean close, per ticker and concept."""
    quarterly_facts = (
        valid_facts(facts)
        .filter(col("start_date").isNull() | period_days().between(*QUARTER_DAYS))
        .groupBy("ticker", "fin_type", trunc("end_date", "quarter"))
        .agg(F.max(struct("end_date", *VERSION_ORDER_COLUMNS)).alias("report"))
        .select("ticker", "fin_type", "report.end_date", "report.val")
    )
    return (
        with_quarter_mean_close(quarterly_facts, prices)
        .groupBy("ticker", "fin_type")
        .agg(
            count("*").alias("quarter_count"),
            pearson(col("val"), col("quarter_mean_close")).alias("correlation"),
        )
        .filter(col("quarter_count") >= _MIN_QUARTERS_FOR_CORRELATION)
    )


def earnings_yield_backtest(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean monthly return of each point-in-time earnings yield quintile.

    Quintile 1 holds the lowest yields. The yield is the latest annual earnings per share filed
    before the month starts, divided by the previous month's last close.
    """
    monthly_returns = (
        monthly_closes(prices)
        .filter(col("previous_close").isNotNull())
        .select("ticker", "month_start", "previous_close", "month_return")
    )
    earnings_yields = (
        with_asof_fundamentals(
            monthly_returns, "month_start", facts, ["earnings_per_share"]
        )
        .withColumn("earnings_yield", col("earnings_per_share") / col("previous_close"))
        .filter(col("earnings_yield").isNotNull())
        .select("month_start", "earnings_yield", "ticker", "month_return")
    )
    quintile = floor(_QUINTILES * col("position") / col("group_size")) + 1
    return (
        with_position(earnings_yields, ["month_start"], ["earnings_yield", "ticker"])
        .groupBy("month_start", quintile.cast("int").alias("quintile"))
        .agg(count("*").alias("ticker_count"), avg("month_return").alias("mean_return"))
    )


def run_facts_with_asof_price(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """As-of join facts to closes with a 7-day lookback, so weekend period ends still match."""
    data = DataFolder(spark, data_dir)
    return facts_with_asof_price(data.facts, data.prices)


def run_point_in_time_fundamentals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a month-end panel of prices and point-in-time fundamentals."""
    data = DataFolder(spark, data_dir)
    return point_in_time_fundamentals(data.facts, data.prices)


def run_price_earnings_ratios(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each company's yearly P/E ratio with its sector median."""
    data = DataFolder(spark, data_dir)
    return price_earnings_ratios(data.facts, data.prices, data.constituents)


def run_concept_price_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate each company's reported concepts with its share price."""
    data = DataFolder(spark, data_dir)
    return concept_price_correlations(data.facts, data.prices)


def run_earnings_yield_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backtest monthly portfolios sorted by earnings yield."""
    data = DataFolder(spark, data_dir)
    return earnings_yield_backtest(data.facts, data.prices)
