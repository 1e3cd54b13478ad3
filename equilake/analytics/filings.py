"""Filing analytics: reporting delays, amendments, 8-K items and event returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    median,
    regexp_replace,
    sequence,
    split,
    struct,
    trim,
    when,
    year,
)

from equilake.analytics.closes import daily_returns, with_market_return
from equilake.analytics.sectors import UNKNOWN, get_ticker_sectors
from equilake.functions.dates import real_date
from equilake.functions.numbers import is_finite
from equilake.operators.as_of import with_max_as_of
from equilake.operators.columns import evaluate_once
from equilake.operators.keyed import broadcast_if_small, null_safe_join, last_per_key
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder

# Filing deadline for each periodic report form, in days after the period end.
REPORT_DEADLINES = {"10-K": 60, "10-Q": 40}
_EVENT_FORM = "8-K"
_AMENDMENT_SUFFIX = "/A"
_EVENT_WINDOW_DAYS = 7


def _parse_filing_dates(filings: DataFrame, *date_cols: str) -> DataFrame:
    """Parse `date_cols` as dates and drop filings where any of them is null or invalid."""
    parsed = evaluate_once(
        filings, **{name: real_date(col(name)) for name in date_cols}
    )
    return parsed.dropna(subset=list(date_cols))


def _with_sector(df: DataFrame, constituents: DataFrame) -> DataFrame:
    return df.join(get_ticker_sectors(constituents), "ticker", "left").fillna(
        {"sector": UNKNOWN}
    )


def filing_delays(filings: DataFrame, constituents: DataFrame) -> DataFrame:
    """Aggregate days from period end to filing for 10-Ks and 10-Qs by sector, form and year."""
    reports = (
        _parse_filing_dates(
            filings.filter(col("form").isin(*REPORT_DEADLINES)),
            "report_date",
            "filing_date",
        )
        .select("ticker", "accession_number", "form", "report_date", "filing_date")
        .filter(col("filing_date") >= col("report_date"))
        .distinct()
    )
    delay = datediff("filing_date", "report_date")
    deadline = coalesce(
        *[when(col("form") == f, d) for f, d in REPORT_DEADLINES.items()]
    )
    return (
        _with_sector(reports, constituents)
        .groupBy("sector", "form", year("report_date").alias("report_year"))
        .agg(
            count("*").alias("filing_count"),
            avg(delay).alias("mean_delay"),
            # An exact median is cheap: Spark keeps one count per distinct delay, in whole days.
            median(delay).alias("median_delay"),
            F.max(delay).alias("max_delay"),
            count_if(delay > deadline).alias("late_count"),
        )
    )


def amendment_links(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Link each amendment to its original filing and count the fact values it changed.

    The original is the latest filing with the same base form and period, filed on or before the
    amendment date. If there is no match, the link columns are null.
    """
    links = materialize(_link_amendments_to_originals(filings))
    fact_keys = ["fin_type", "start_date", "end_date"]
    linked_ids = links.filter(col("original_accession").isNotNull()).select(
        "ticker",
        explode(array("accession_number", "original_accession")).alias(
            "accession_number"
        ),
    )
    values = materialize(
        facts.filter(is_finite(col("val")))
        .join(broadcast_if_small(linked_ids), linked_ids.columns, "left_semi")
        .groupBy(*linked_ids.columns, *fact_keys)
        .agg(F.max("val").alias("val"))
    )
    original_values = values.toDF(
        "ticker", "original_accession", *fact_keys, "original_val"
    )
    change_counts = (
        null_safe_join(
            values.join(links, linked_ids.columns),
            original_values,
            original_values.columns[:-1],
        )
        .groupBy(*linked_ids.columns)
        .agg(count_if(col("val") != col("original_val")).alias("changed_facts"))
    )
    zero_if_linked = when(col("original_accession").isNotNull(), 0)
    return links.join(change_counts, linked_ids.columns, "left").withColumn(
        "changed_facts", coalesce("changed_facts", zero_if_linked)
    )


def _link_amendments_to_originals(filings: DataFrame) -> DataFrame:
    filing_keys = ["ticker", "accession_number"]
    order_cols = ["filing_date", "report_date", "form"]
    parsed = _parse_filing_dates(
        filings.filter(col("form").isNotNull()), "report_date", "filing_date"
    )
    deduplicated = last_per_key(
        parsed.select(*filing_keys, *order_cols), filing_keys, order_cols
    )
    amendments = deduplicated.filter(
        col("form").endswith(_AMENDMENT_SUFFIX)
    ).withColumn("base_form", regexp_replace("form", rf"{_AMENDMENT_SUFFIX}\z", ""))
    report_keys = ["ticker", "report_date", "base_form"]
    originals = with_max_as_of(
        amendments.select(*report_keys, "filing_date").distinct(),
        deduplicated.withColumnRenamed("form", "base_form"),
        report_keys,
        "filing_date",
        {"original": struct("filing_date", "accession_number")},
    )
    return null_safe_join(amendments, originals, [*report_keys, "filing_date"]).select(
        *filing_keys,
        "form",
        col("original.accession_number").alias("original_accession"),
        datediff("filing_date", "original.filing_date").alias("days_after"),
    )


def event_item_counts(filings: DataFrame, constituents: DataFrame) -> DataFrame:
    """Count distinct 8-K filings and companies by month, sector and item code."""
    items = (
        _parse_filing_dates(filings.filter(col("form") == _EVENT_FORM), "filing_date")
        .withColumn("item_code", explode(split("item_codes", ",")))
        .withColumn("item_code", trim("item_code"))
        .filter(col("item_code") != "")
    )
    month = col("filing_date").cast("string").substr(1, 7)
    return (
        _with_sector(items, constituents)
        .groupBy(month.alias("filing_month"), "sector", "item_code")
        .agg(
            count_distinct("accession_number").alias("filing_count"),
            count_distinct("ticker").alias("ticker_count"),
        )
    )


def filing_event_returns(filings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute cumulative market-adjusted returns around each annual or quarterly report.

    `abnormal_return` covers the filing date and the following week; `runup_abnormal_return` covers
    the preceding week. Each filing date is exploded into its 15-day event window, which turns the
    range join into an equi-join.
    """
    event_keys = ["ticker", "filing_date"]
    events = (
        _parse_filing_dates(
            filings.filter(col("form").isin(*REPORT_DEADLINES)), "filing_date"
        )
        .select("ticker", "accession_number", "filing_date")
        .distinct()
    )
    offsets = sequence(lit(-_EVENT_WINDOW_DAYS), lit(_EVENT_WINDOW_DAYS))
    abnormal_return = col("daily_return") - col("market_return")
    on_or_after_filing = col("offset") >= 0
    event_returns = (
        events.select(*event_keys)
        .distinct()
        .withColumn("offset", explode(offsets))
        .withColumn("trade_date", date_add("filing_date", "offset"))
        .join(with_market_return(daily_returns(prices)), ["ticker", "trade_date"])
        .groupBy(*event_keys)
        .agg(
            count_if(on_or_after_filing).alias("return_count"),
            F.sum(when(on_or_after_filing, abnormal_return)).alias("abnormal_return"),
            F.sum(when(~on_or_after_filing, abnormal_return)).alias(
                "runup_abnormal_return"
            ),
        )
    )
    return null_safe_join(
        events, event_returns.filter(col("return_count") > 0), event_keys
    )


def run_filing_delays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the delay between period end and filing date."""
    data = DataFolder(spark, data_dir)
    return filing_delays(data.filings, data.constituents)


def run_amendment_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Link amendments to their original filings and count the values that changed."""
    data = DataFolder(spark, data_dir)
    return amendment_links(data.filings, data.facts)


def run_event_item_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count 8-K item codes by month and sector."""
    data = DataFolder(spark, data_dir)
    return event_item_counts(data.filings, data.constituents)


def run_filing_event_returns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how share prices react to annual and quarterly reports."""
    data = DataFolder(spark, data_dir)
    return filing_event_returns(data.filings, data.prices)
