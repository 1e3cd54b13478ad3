"""Earnings surprises and post-earnings-announcement drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    expr,
    last,
    lead,
    min_by,
    struct,
    trunc,
    unix_date,
)

from equilake.analytics.closes import daily_closes, ticker_date_window
from equilake.analytics.periods import QUARTER_DAYS, YEAR_DAYS, valid_facts, period_days
from equilake.operators.keyed import union_all
from equilake.operators.ordering import exact_median, with_position
from equilake.session import materialize
from equilake.sources.data_folder import DataDir, DataFolder

# Offsets, in number of closes, from the last close before the filing date.
REACTION_CLOSES, DRIFT_CLOSES = 2, 62

_NUM_SURPRISE_GROUPS = 5


def earnings_changes(facts: DataFrame) -> DataFrame:
    """Return the first `filed` date and year-over-year EPS `change` per ticker and quarter.

    The prior-year quarter must have been filed by that date. Only originally reported values are
    used, since later restatements were not part of the announcement.
    """
    quarterly_eps = (
        valid_facts(facts.filter(col("fin_type") == "EarningsPerShare"))
        .filter(period_days().between(*QUARTER_DAYS))
        .groupBy("ticker", "end_date")
        .agg(
            F.min("filed").alias("filed"),
            min_by("val", struct("filed", -col("val"))).alias("val"),
        )
    )
    end_date_window = Window.partitionBy("ticker").orderBy(unix_date("end_date"))
    prior_year_window = end_date_window.rangeBetween(-max(YEAR_DAYS), -min(YEAR_DAYS))
    prior_reports = collect_list(struct("end_date", "filed", "val")).over(
        prior_year_window
    )
    prior = array_max(
        F.filter("earlier", lambda report: report["filed"] <= col("filed"))
    )
    return (
        quarterly_eps.withColumn("earlier", prior_reports)
        .select(
            "ticker", "end_date", "filed", (col("val") - prior["val"]).alias("change")
        )
        .filter(col("change").isNotNull())
    )


def earnings_events(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute `surprise`, `reaction` and `drift` for `earnings_changes` with enough price data.

    The surprise is the EPS change divided by the last close before the filing date.
    """

    def lead_close(offset: int) -> Column:
        return lead("close_price", offset).over(ticker_date_window())

    price_moves = struct(
        "close_price",
        (lead_close(REACTION_CLOSES) / col("close_price") - 1).alias("reaction"),
        (lead_close(DRIFT_CLOSES) / lead_close(REACTION_CLOSES) - 1).alias("drift"),
    )
    closes = daily_closes(prices).select(
        "ticker", "trade_date", price_moves.alias("moves")
    )
    reports = earnings_changes(facts).withColumn("trade_date", col("filed"))
    # Sort reports before the same day's close, so the as-of join only matches earlier closes.
    as_of_window = Window.partitionBy("ticker").orderBy(
        "trade_date", col("filed").isNull()
    )
    last_moves = last("moves", True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    surprise = (col("change") / col("moves.close_price")).alias("surprise")
    return (
        union_all(closes, reports)
        .withColumn("moves", last_moves)
        .filter(col("filed").isNotNull() & col("moves.drift").isNotNull())
        .select(
            "ticker", "end_date", "filed", surprise, "moves.reaction", "moves.drift"
        )
    )


def earnings_surprise_drift(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the median reaction and drift per calendar quarter and surprise quintile."""
    events = earnings_events(facts, prices).withColumn(
        "quarter_start", trunc("filed", "quarter")
    )
    ranked = with_position(
        events, ["quarter_start"], ["surprise", "ticker", "end_date"]
    )
    quintile = expr(
        f"CAST({_NUM_SURPRISE_GROUPS} * position DIV group_size + 1 AS int)"
    )
    binned_events = materialize(ranked.withColumn("quintile", quintile))
    group_keys = ["quarter_start", "quintile"]
    return (
        binned_events.groupBy(*group_keys)
        .agg(count("*").alias("event_count"))
        .join(
            exact_median(binned_events, group_keys, "reaction", "median_reaction"),
            group_keys,
        )
        .join(
            exact_median(binned_events, group_keys, "drift", "median_drift"), group_keys
        )
    )


def run_earnings_surprise_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group quarterly reports by earnings surprise, and measure the price reaction and drift."""
    data = DataFolder(spark, data_dir)
    return earnings_surprise_drift(data.facts, data.prices)
