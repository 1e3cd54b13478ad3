"""Per-ticker summaries of the tables stored in a warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from equilake.functions.dates import parse_date_key
from equilake.functions.numbers import is_finite
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import union_all
from equilake.schemas import FACTS, FILINGS, PRICES, TableSpec
from equilake.session import bounded_tasks, materialize
from equilake.sources.warehouse import Warehouse

_DAY = "year_month_day"
_FILING = "accession_number"


@dataclass(frozen=True)
class TableAggregates:
    """Partial aggregates of the facts, filings and prices tables, used by the reports.

    `fact_rows`, `filing_rows` and `price_rows` count the source rows behind each aggregate row.
    `price_sum` and `price_count` include finite prices only.
    """

    facts: DataFrame
    filings: DataFrame
    prices: DataFrame


def aggregate_tables(warehouse: Warehouse) -> TableAggregates:
    """Pre-aggregate facts and prices in one scan each, for reuse across reports.

    Only prices on a fact's date can join, so a ticker's other dates are collapsed into one group.
    """
    per_row = _per_row_aggregates(warehouse)
    with bounded_tasks(per_row.facts):
        facts = materialize(
            per_row.facts.groupBy("ticker", _DAY, _FILING).agg(
                _sum_or_zero("fact_rows")
            )
        )
    flagged_prices = KeyFilter.of(facts, ["ticker", _DAY]).marked(
        per_row.prices, "may_join"
    )
    price_groups = flagged_prices.groupBy(
        "ticker", when(col("may_join"), col(_DAY)).alias(_DAY)
    )
    with bounded_tasks(flagged_prices):
        prices = materialize(
            price_groups.agg(
                *map(_sum_or_zero, ("price_rows", "price_sum", "price_count"))
            )
        )
    return TableAggregates(facts, per_row.filings, prices)


def summarize_holdings(source: Warehouse | TableAggregates) -> DataFrame:
    """Return each stored ticker's row count per table, mean finite price and filing bookmark."""
    aggregates = (
        source if isinstance(source, TableAggregates) else _per_row_aggregates(source)
    )
    combined = union_all(
        aggregates.facts.drop(_DAY), aggregates.filings, aggregates.prices.drop(_DAY)
    )
    return combined.groupBy("ticker").agg(
        *map(_sum_or_zero, ("fact_rows", "filing_rows", "price_rows")),
        try_divide(F.sum("price_sum"), F.sum("price_count")).alias("mean_adj_close"),
        parse_date_key(F.min(_DAY)).cast("string").alias("min_time"),
        parse_date_key(F.max(_DAY)).cast("string").alias("max_time"),
    )


def joined_row_counts(source: Warehouse | TableAggregates) -> DataFrame:
    """Return `joined_rows`, the per-ticker row count of the facts, prices and filings join.

    Multiplies per-key counts to avoid join fan-out on duplicate keys.
    """
    aggregates = (
        source if isinstance(source, TableAggregates) else aggregate_tables(source)
    )
    filing_counts = aggregates.filings.groupBy("ticker", _FILING).agg(
        _sum_or_zero("filing_rows")
    )
    return (
        aggregates.facts.join(filing_counts, ["ticker", _FILING])
        .groupBy("ticker", _DAY)
        .agg(F.sum(col("fact_rows") * col("filing_rows")).alias("linked"))
        .join(aggregates.prices, ["ticker", _DAY])
        .groupBy("ticker")
        .agg(F.sum(col("linked") * col("price_rows")).alias("joined_rows"))
    )


def _per_row_aggregates(warehouse: Warehouse) -> TableAggregates:
    def read_with_count(
        spec: TableSpec, count_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        return warehouse.read(spec).select(
            "ticker", _DAY, lit(1).alias(count_col), *extra_cols
        )

    has_finite_price = is_finite(col("adj_close"))
    price_sum = when(has_finite_price, col("adj_close")).alias("price_sum")
    return TableAggregates(
        read_with_count(FACTS, "fact_rows", _FILING),
        read_with_count(FILINGS, "filing_rows", _FILING),
        read_with_count(
            PRICES,
            "price_rows",
            price_sum,
            has_finite_price.cast("int").alias("price_count"),
        ),
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)
