"""Derived columns of the stored tables, computed from their source fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, trunc, try_divide, when

from equilake.functions.dates import (
    coalesce_date_key,
    parse_date_key,
    month_window,
    real_date,
)
from equilake.functions.identifiers import filing_url, padded_cik
from equilake.functions.numbers import is_finite
from equilake.operators.columns import evaluate_once
from equilake.operators.keyed import look_up
from equilake.schemas import CONSTITUENTS, FACTS, FILINGS, PRICE_MEAN_FIELDS, PRICES


def fact_day() -> Column:
    """Return a fact's period end date, or its start date if the end is missing or invalid."""
    return coalesce(real_date(col("end_date")), real_date(col("start_date")))


def filing_day() -> Column:
    """Return a filing's report date, falling back to its filing date."""
    return coalesce(real_date(col("report_date")), real_date(col("filing_date")))


def document_link() -> Column:
    """Build the URL of a filing's primary document."""
    return filing_url(col("cik"), col("accession_number"), col("primary_document"))


def with_fact_columns(facts: DataFrame) -> DataFrame:
    """Add `month_window` and the date key `year_month_day`."""
    start = real_date(col("start_date"))
    end = real_date(col("end_date"))
    date_key = coalesce_date_key(col("end_date"), col("start_date"))
    return facts.withColumns(
        {"month_window": month_window(start, end), "year_month_day": date_key}
    )


def with_filing_columns(filings: DataFrame) -> DataFrame:
    """Add `file_url` and the date key `year_month_day`."""
    date_key = coalesce_date_key(col("report_date"), col("filing_date"))
    return filings.withColumns(
        {"file_url": document_link(), "year_month_day": date_key}
    )


def _month() -> Column:
    return trunc(parse_date_key(col("year_month_day")), "month")


def price_quarter() -> Column:
    """Return the first day of a price row's quarter, or null if its date is invalid."""
    return trunc(_month(), "quarter")


def monthly_totals(prices: DataFrame, undated: bool = False) -> DataFrame:
    """Aggregate prices by ticker and `month` into `rows`, `price_sum` and `price_count`.

    `price_sum` and `price_count` cover finite prices only. Rows with invalid dates are dropped
    unless `undated` is set, which groups them under a null month and ignores their prices.
    """
    with_month = evaluate_once(prices, month=_month())
    has_valid_date = col("month").isNotNull()
    finite_price = when(has_valid_date & is_finite(col("adj_close")), col("adj_close"))
    totals = F.sum(finite_price).alias("price_sum"), count(finite_price).alias(
        "price_count"
    )
    grouped = (with_month if undated else with_month.filter(has_valid_date)).groupBy(
        "ticker", "month"
    )
    return grouped.agg(*totals, count("*").alias("rows"))


def with_price_means(prices: DataFrame, eager: bool = False) -> DataFrame:
    """Add the ticker's mean finite price for each row's calendar quarter and month.

    The means are aggregated and joined back, so a day may have any number of duplicates. If
    `eager`, they are computed immediately so that the join can broadcast them or handle a skewed
    month. Otherwise evaluation is lazy, and a query that doesn't use the means never computes them.
    """
    prices = prices.drop(*PRICE_MEAN_FIELDS.names)
    quarter_window = Window.partitionBy("ticker", trunc("month", "quarter"))
    means = monthly_totals(prices, undated=eager).select(
        "ticker",
        "month",
        "rows",
        try_divide(
            F.sum("price_sum").over(quarter_window),
            F.sum("price_count").over(quarter_window),
        ).alias("quarter_mean_adj_close"),
        try_divide("price_sum", "price_count").alias("month_mean_adj_close"),
    )
    with_month = prices.withColumn("month", _month())
    join_keys = ["ticker", "month"]
    if eager:
        return look_up(with_month, means, join_keys, left_rows="rows").drop("month")
    return with_month.join(means.drop("rows"), join_keys, "left").drop("month")


def with_chart_means(quotes: DataFrame) -> DataFrame:
    """Add quarterly and monthly means in a single pass, assuming one response per ticker."""

    def mean_by(period: Column) -> Column:
        mean = avg("adj_close").over(
            Window.partitionBy("response_id", "ticker", period)
        )
        return when(col("month").isNotNull(), mean)

    means = {
        "quarter_mean_adj_close": mean_by(trunc("month", "quarter")),
        "month_mean_adj_close": mean_by(col("month")),
    }
    return quotes.withColumn("month", _month()).withColumns(means).drop("month")


# Maps each stored table to the transformation that derives its rows from the source fields.
DERIVATIONS = {
    FACTS.name: with_fact_columns,
    FILINGS.name: with_filing_columns,
    PRICES.name: with_price_means,
    CONSTITUENTS.name: lambda df: df.withColumn("cik", padded_cik(col("cik"))),
}
