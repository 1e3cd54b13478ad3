"""Refresh jobs: upsert newly landed documents, and report change counts per ticker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from equilake.functions.numbers import has_multiple_values
from equilake.jobs.intake import LOAD_LOG, Intake
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    last_per_key,
    union_all,
)
from equilake.schemas import FACT_FIELDS, FACTS, FILING_FIELDS, FILINGS
from equilake.session import materialize, materialize_large, materialize_split
from equilake.sources.data_folder import DataDir, DataFolder
from equilake.sources.derived import with_fact_columns, with_filing_columns
from equilake.sources.responses import (
    FACTS_FEED,
    SUBMISSIONS_FEED,
    fact_rows,
    filing_rows,
)
from equilake.sources.warehouse import Warehouse

_CHANGE_TYPES = ("inserted", "changed", "unchanged")


def refresh_filings(warehouse: Warehouse, landing: DataFolder) -> DataFrame:
    """Upsert each ticker's latest submissions; count its inserted, changed and unchanged filings.

    A filing that appears in several documents is assigned the ticker of the latest one. Each
    document repeats the company's history, so only new or changed filings are merged.
    """
    intake = Intake.of(landing, SUBMISSIONS_FEED)
    table = warehouse.table(FILINGS)
    incoming = _deduplicate_keep_last(
        filing_rows(intake.payloads()), FILING_FIELDS.names, FILINGS.key
    )
    classified = _classify_changes(
        incoming, table.read(), FILINGS.key, FILING_FIELDS.names
    )
    classified_incoming = materialize(
        classified.filter(col("effect") != "kept").select("incoming.*", "effect")
    )
    upserts = classified_incoming.filter(col("effect") != "unchanged").drop("effect")
    table.upsert(with_filing_columns(upserts))
    warehouse.table(LOAD_LOG).append(intake.log_entries())
    return classified_incoming.groupBy("ticker").agg(*_change_type_counts())


def refresh_facts(warehouse: Warehouse, landing: DataFolder) -> DataFrame:
    """Upsert each ticker's latest facts; count its inserted, changed and unchanged values.

    Only new or changed facts are merged. A fact with a new label or form but the same value is
    rewritten but counted as unchanged. `kept` counts the existing rows absent from the document.
    """
    intake = Intake.of(landing, FACTS_FEED)
    table = warehouse.table(FACTS)
    incoming = _deduplicate_facts(fact_rows(intake.payloads()))
    existing = table.read_tickers(intake.usable)
    key_filter = KeyFilter.of(existing, FACTS.key)
    possible_matches, inserts = materialize_split(
        key_filter.marked(incoming, "doubtful"), "doubtful"
    )
    row_hash = unhex(sha2(to_json(struct(*FACT_FIELDS.names)), 256)).alias("details")
    hashed_dfs = [
        df.select(*FACTS.key, "val", row_hash) for df in (possible_matches, existing)
    ]
    hash_differs = has_multiple_values(col("details")).alias("differs")
    classified = materialize_large(
        _classify_changes(*hashed_dfs, FACTS.key, ["val"], hash_differs).drop(
            "incoming"
        )
    )
    upsert_keys = materialize(
        classified.filter("differs OR effect = 'inserted'").select(*FACTS.key)
    )
    candidates = KeyFilter.of(upsert_keys, FACTS.key).possible(possible_matches)
    upserts = null_safe_join(candidates, broadcast_if_small(upsert_keys), FACTS.key)
    table.upsert(
        materialize_large(with_fact_columns(upserts)), new=with_fact_columns(inserts)
    )
    warehouse.table(LOAD_LOG).append(intake.log_entries())
    all_classified = union_all(
        classified, inserts.select("ticker", lit("inserted").alias("effect"))
    )
    retained_count = F.sum(
        when(col("effect") == "kept", col("stored_rows")).otherwise(0)
    )
    report = all_classified.groupBy("ticker").agg(
        *_change_type_counts(), retained_count.alias("kept")
    )
    return report.filter(greatest(*_CHANGE_TYPES) > 0)


def _deduplicate_facts(df: DataFrame) -> DataFrame:
    """Keep the last fact per key, dropping facts with no accession number.

    All facts for a key come from one response, so the task that parses it needs no shuffle.
    """
    key = [
        "response_id",
        "ticker",
        "fin_type",
        "accession_number",
        "start_date",
        "end_date",
    ]
    valid_df = df.filter(col("accession_number").isNotNull())
    projected_df = valid_df.select(*FACT_FIELDS.names, "response_id", "position")
    return last_per_key(projected_df, key, ["position"]).select(*FACT_FIELDS.names)


def _deduplicate_keep_last(
    df: DataFrame, fields: Sequence[str], key: Sequence[str]
) -> DataFrame:
    order_cols = ("response_id", "position")
    valid_df = df.filter(col("accession_number").isNotNull()).select(
        *fields, *order_cols
    )
    return last_per_key(valid_df, key, order_cols).drop(*order_cols)


def _classify_changes(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the `incoming` values, `stored_rows` count and change type (`effect`) for every key.

    A key present in both inputs is unchanged if all its rows are equal (null-safe) on
    `compare_cols`. This uses one aggregation over the union of the inputs, which, unlike a join,
    combines duplicates before the shuffle.
    """
    is_incoming = col("is_new")
    values = struct(*compare_cols)
    combined = union_all(
        incoming.withColumn("is_new", lit(True)),
        existing.withColumn("is_new", lit(False)),
    )
    change_type = (
        when(bool_and(is_incoming), "inserted")
        .when(~bool_or(is_incoming), "kept")
        .when(has_multiple_values(values), "changed")
        .otherwise("unchanged")
    )
    return combined.groupBy(*key).agg(
        F.max(when(is_incoming, values)).alias("incoming"),
        count_if(~is_incoming).alias("stored_rows"),
        change_type.alias("effect"),
        *aggregates,
    )


def _change_type_counts() -> list[Column]:
    return [count_if(col("effect") == name).alias(name) for name in _CHANGE_TYPES]


def run_refresh_filings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert the landed submissions into the stored filings, and report the changes by ticker."""
    data = DataFolder(spark, data_dir)
    return refresh_filings(Warehouse.scratch(spark, archive=data, bucketed=True), data)


def run_refresh_company_facts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert the landed facts documents into the stored facts, and report the changes by ticker."""
    data = DataFolder(spark, data_dir)
    return refresh_facts(Warehouse.scratch(spark, archive=data, bucketed=True), data)
