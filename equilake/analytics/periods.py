"""Fact date validation and deduplication to the latest version of each reporting period.

Filings repeat earlier periods, sometimes with restated values. The latest filing takes precedence.
Ties are broken by accession number and then by value, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from equilake.functions.dates import real_date
from equilake.functions.numbers import is_finite
from equilake.operators.columns import evaluate_once
from equilake.schemas import columns

PERIOD_FIELDS = columns(
    ticker="string", fin_type="string", start_date="date", end_date="date"
)
PERIOD = tuple(PERIOD_FIELDS.names)
VERSION_ORDER_COLUMNS = ("filed", "accession_number", "val")

# Period lengths in days. The ranges allow for fiscal calendars of 52 or 53 weeks.
QUARTER_DAYS = (80, 100)
YEAR_DAYS = (350, 380)

# Map statement columns to their source concepts: annual flows and point-in-time balances.
YEARLY_ITEMS = {
    "revenues": "Revenues",
    "net_income": "NetIncome",
    "earnings_per_share": "EarningsPerShare",
    "operating_cash_flow": "OperatingCashFlow",
}
INSTANT_ITEMS = {
    "assets": "Assets",
    "liabilities": "Liabilities",
    "equity": "Equity",
    "shares_outstanding": "SharesOutstanding",
}
CONCEPTS = YEARLY_ITEMS | INSTANT_ITEMS


def period_days() -> Column:
    """Return the days from `start_date` to `end_date`, or null for an instant fact."""
    return datediff("end_date", "start_date")


def valid_facts(facts: DataFrame) -> DataFrame:
    """Parse the date columns and keep facts with a finite value and valid dates.

    A null `start_date` in the input is allowed and marks an instant fact.
    """
    parsed_dates = {
        name: real_date(col(name)) for name in ("start_date", "end_date", "filed")
    }
    finite_facts = facts.filter(is_finite(col("val")))
    return (
        evaluate_once(
            finite_facts, **parsed_dates, _is_instant=col("start_date").isNull()
        )
        .filter(col("end_date").isNotNull() & col("filed").isNotNull())
        .filter(col("_is_instant") | col("start_date").isNotNull())
        .drop("_is_instant")
    )


def current_values(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each period's latest `filed`, `accession_number` and `val`, plus any `aggregates`."""
    periods = facts.groupBy(*PERIOD).agg(
        F.max(struct(*VERSION_ORDER_COLUMNS)).alias("_report"), *aggregates
    )
    return periods.select("*", "_report.*").drop("_report")


def filter_statement_facts(facts: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return valid facts for `items` that have the expected period type: fiscal year or instant."""
    is_yearly = col("fin_type").isin(*YEARLY_ITEMS.values())
    period_matches = when(is_yearly, period_days().between(*YEAR_DAYS)).otherwise(
        col("start_date").isNull()
    )
    item_facts = facts.filter(col("fin_type").isin([CONCEPTS[item] for item in items]))
    return valid_facts(item_facts).filter(period_matches)


def item_report_struct(item: str) -> Column:
    """Build a struct that orders `item` facts by period end, then version; null for other facts."""
    return when(
        col("fin_type") == CONCEPTS[item], struct("end_date", *VERSION_ORDER_COLUMNS)
    )


def pivot_statements(facts: DataFrame, items: Sequence[str]) -> DataFrame:
    """Pivot `items` into columns holding the latest value per ticker and `end_date`."""
    latest_values = [
        F.max(item_report_struct(item))["val"].alias(item) for item in items
    ]
    return (
        filter_statement_facts(facts, items)
        .groupBy("ticker", "end_date")
        .agg(*latest_values)
    )
