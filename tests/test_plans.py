"""Test the physical plan properties that performance at scale depends on."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, sqrt, when

from equilake import DataFolder, Warehouse
from equilake.jobs.explore import facts_prices_filings
from equilake.jobs.merge import refresh_prices
from equilake.operators.columns import conform
from equilake.operators.keyed import broadcast_if_small, null_safe_join
from equilake.operators.upsert import upsert
from equilake.schemas import FACTS, FILINGS, PRICES
from equilake.session import (
    default_settings,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from equilake.sources.derived import with_price_means
from tests.expectations import JOBS
from tests.support import assert_rows, get_final_plan, settings

# Spark's thresholds for a skewed partition, scaled down to test size.
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name: get_final_plan(JOBS[name](spark, str(sample_data / "sf0.001")))


@pytest.fixture
def hot_prices(spark):
    """Yield skewed prices where a third of the rows share the same ticker and day."""
    with settings(spark, SKEW_TEST_CONF):
        yield spark.range(0, 30_000, numPartitions=6).select(
            when(col("id") % 3 == 0, "HOT")
            .otherwise(F.hex(col("id") % 999))
            .alias("ticker"),
            when(col("id") >= 0, "20240102").alias("year_month_day"),
            sqrt("id").alias("adj_close"),
        )


@pytest.fixture
def repeated_keys(spark):
    """Yield rows where a third share one key, with AQE skew join handling disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    key = when(col("id") % 3 == 0, "HOT").otherwise(F.hex(col("id") % 999))
    key_columns = ("ticker", "year_month_day", "accession_number")
    with settings(spark, conf):
        yield spark.range(0, 30_000, numPartitions=24).select(
            *map(key.alias, key_columns)
        )


def test_ticker_filter_prunes_partitions_of_all_three_tables(
    spark, sample_data, tmp_path
):
    warehouse = Warehouse(
        spark, tmp_path, archive=DataFolder(spark, sample_data / "sf0.001")
    )
    for spec in (FACTS, FILINGS, PRICES):
        warehouse.table(spec).adopt_archive()
    plan = get_final_plan(facts_prices_filings(warehouse, "ZUVORA"))
    assert len(re.findall(r"PartitionFilters: \[[^\]]*= ZUVORA", plan)) == 3


def test_join_prunes_unused_columns_and_aggregates(plan_of):
    plan = plan_of("facts_prices_filings_one_ticker")
    assert plan.count("FileScan") == plan.count("EqualTo(ticker,ZUVORA)") == 3
    assert "description" not in plan
    assert "Aggregate" not in plan


def test_bookmarks_use_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("filing_bookmarks")
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["price_rolling_statistics", "max_drawdowns", "market_betas"]
)
def test_price_windows_share_one_scan_and_one_shuffle_by_ticker(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(ticker#\d+, \d", plan)) == 1


def test_each_page_and_payload_is_parsed_once(plan_of):
    assert plan_of("constituent_changes").count("ArrowEvalPython") == 1
    assert plan_of("facts_all_units").count("from_json") == 1


def test_top_companies_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("sector_top_companies")
    )


def test_joining_hot_key_to_its_aggregate_uses_skew_join(hot_prices):
    joined_df = null_safe_join(
        hot_prices, hot_prices.groupBy("ticker").count(), ["ticker"]
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_price_means_use_skew_join_for_hot_day(hot_prices):
    assert "skew=true" in get_final_plan(with_price_means(hot_prices))


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_upsert_distributes_duplicate_keys_across_partitions(spark, repeated_keys):
    target_df = repeated_keys.select(*PRICES.key, lit(1.0).alias("adj_close"))
    merged_df = materialize(
        upsert(target_df, materialize(target_df.distinct()), PRICES.key, "update_id")
    )
    assert merged_df.count() == 30_000 and largest_partition_fraction(merged_df) < 0.15


def test_main_join_distributes_duplicate_facts_across_partitions(
    spark, repeated_keys, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, buckets=2, rows_per_file=500)
    for spec in (FACTS, FILINGS, PRICES):
        df = repeated_keys if spec is FACTS else repeated_keys.distinct()
        warehouse.table(spec).overwrite(conform(df, spec.schema, spec.schema.names))
    with settings(spark, {"spark.sql.files.minPartitionNum": "60"}):
        joined_df = materialize(facts_prices_filings(warehouse))
    assert joined_df.count() == 30_000 and largest_partition_fraction(joined_df) < 0.15


def test_upsert_scans_full_target_rows_once(spark, sample_data):
    target_df = DataFolder(spark, sample_data / "sf0.001").prices
    updates_df = materialize(target_df.dropDuplicates(list(PRICES.key)).limit(30))
    assert (
        get_final_plan(upsert(target_df, updates_df, PRICES.key, "update_id")).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize("buckets", [None, 8])
def test_ticker_operations_read_only_matching_partitions(
    spark, sample_data, tmp_path, buckets
):
    data = DataFolder(spark, sample_data / "sf0.001")
    warehouse = Warehouse(spark, tmp_path, archive=data, buckets=buckets)
    expected = facts_prices_filings(warehouse, "ZUVORA").collect()
    for table in map(warehouse.table, (FACTS, FILINGS, PRICES)):
        table.adopt_archive()
        partition_dir = table.layout().folder_of(spark, "ZUVORA")
        for path in Path(table.path).glob("*/*.parquet"):
            if path.parent.name != partition_dir:
                # Deliberately corrupted, so that opening it fails the test.
                path.write_text("no Parquet")
    assert_rows(facts_prices_filings(warehouse, "ZUVORA"), expected)
    prices_df = data.prices.filter("ticker = 'ZUVORA'")
    assert warehouse.table(PRICES).read_tickers(prices_df).count() == prices_df.count()
    refresh_prices(warehouse, prices_df.dropDuplicates(["ticker"]))


def test_broadcasts_only_when_measured_size_is_small(spark):
    large_df = spark.range(100_000)
    ids_df = materialize(spark.range(1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" in get_final_plan(
            large_df.join(broadcast_if_small(ids_df.filter("id < 9")), "id")
        )
        assert "Broadcast" not in get_final_plan(
            large_df.join(broadcast_if_small(ids_df), "id")
        )


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_checkpoint_dir():
    assert new_scratch_path(make_cluster_session("hdfs:///shared/")).startswith(
        "hdfs:///shared/equilake-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


def test_default_settings_respect_session_conf_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_settings(spark, {conf_key: "99"}):
            stack.enter_context(default_settings(spark, {conf_key: "99"}))
        assert spark.conf.get(conf_key) == "99"
    assert spark.conf.get(conf_key, None) is None
