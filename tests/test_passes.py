"""Test how many times the update jobs scan and shuffle their rows, using synthetic data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from equilake import DataFolder, Warehouse, session
from equilake.jobs.merge import merge_facts, price_means_refresh
from equilake.jobs.refresh import refresh_facts
from equilake.operators import key_filter
from equilake.operators.upsert import upsert
from equilake.schemas import FACTS, PRICES
from equilake.sources.derived import with_price_means
from tests.expectations import JOBS, assert_job_result
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    list_data_files,
    connect_duckdb,
    make_df,
    settings,
    sum_stage_metrics,
    write_data_folder,
)
from tests.test_costs import facts_document
from tests.test_plans import largest_partition_fraction

ROW_COUNT = 4000
PRICE_SCHEMA = "ticker string, year_month_day string, adj_close double"


def fact(number, **values):
    return {
        "ticker": f"T{number // 1000}",
        "fin_type": f"Concept{number}",
        "description": None,
        "accession_number": "1",
        "end_date": "2023-12-29",
        "val": 1.0,
    } | values


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force the large-input code paths, where intermediate Parquet reads count as input records."""
    monkeypatch.setattr(session, "is_bulky", lambda *_: True)
    with settings(spark, LARGE_INPUT_CONF):
        yield


def count_input_records(spark, action):
    return sum_stage_metrics(spark, action, "inputRecords")[0]


@pytest.mark.parametrize(
    "job",
    [
        "refresh_company_facts",
        "update_warehouse",
        "merge_company_facts",
        "merge_filings",
    ],
)
def test_large_input_code_paths_handle_edge_cases(spark, at_scale, tmp_path, job):
    folder = write_data_folder(tmp_path, **generate_edge_case_tables())
    assert_job_result(job, JOBS[job](spark, folder), connect_duckdb(folder))


def test_refresh_scans_new_facts_only_to_write_and_count(spark, at_scale, tmp_path):
    response = {
        "response_id": 1,
        "ticker": "NEW",
        "payload": facts_document(map(fact, range(ROW_COUNT))),
    }
    folder = write_data_folder(
        tmp_path, company_facts=[fact(0)] * 2, facts_responses=[response] * 2
    )
    data = DataFolder(spark, folder)
    warehouse = Warehouse(spark, tmp_path / "lake", archive=data, buckets=2)

    def run_refresh():
        assert_rows(refresh_facts(warehouse, data), [("NEW", ROW_COUNT, 0, 0, 0)])

    assert ROW_COUNT <= count_input_records(spark, run_refresh) < 2.5 * ROW_COUNT
    assert_rows(refresh_facts(warehouse, data), [("NEW", 0, 0, ROW_COUNT, 0)])
    grouped_facts = (
        Warehouse.open(spark, warehouse.root)
        .read(FACTS)
        .groupBy("ticker", "year_month_day")
    )
    assert_rows(
        grouped_facts.count(), [("NEW", "20231229", ROW_COUNT), ("T0", "20231229", 2)]
    )


def test_insert_only_rows_refresh_group_means(spark, warehouse):
    table = warehouse.table(PRICES)
    empty_df = make_df(spark, PRICE_SCHEMA, [])
    for row in ("A", "20240102", 1.0), ("A", "20240202", 3.0):
        table.upsert(
            empty_df,
            renewal=price_means_refresh(),
            new=make_df(spark, PRICE_SCHEMA, [row]),
        )
    means_df = table.read().select("quarter_mean_adj_close", "month_mean_adj_close")
    assert_rows(means_df, [(2.0, 1.0), (2.0, 3.0)])


def test_warehouse_update_scans_facts_three_times_and_prices_five_times(
    spark, at_scale, tmp_path
):
    days = [
        f"2023{month:02}{day:02}" for month in range(3, 13) for day in range(10, 30)
    ]
    prices = [
        {
            "ticker": f"T{n // len(days)}",
            "year_month_day": days[n % len(days)],
            "adj_close": n,
        }
        for n in range(ROW_COUNT)
    ]
    folder = write_data_folder(
        tmp_path,
        company_facts=map(fact, range(ROW_COUNT)),
        company_filings=[{"ticker": "T0", "accession_number": "1"}] * 2,
        stock_prices=prices,
        fact_updates=[fact(0, update_id=1, val=2.0)],
        price_updates=[prices[0] | {"update_id": 1, "adj_close": None}],
    )

    def run_update():
        assert_job_result(
            "update_warehouse",
            JOBS["update_warehouse"](spark, folder),
            connect_duckdb(folder),
        )

    assert 2 * ROW_COUNT <= count_input_records(spark, run_update) < 8.5 * ROW_COUNT


@pytest.mark.parametrize("pages", [100, 1], ids=["rows set aside", "filter full"])
def test_upsert_updates_null_and_duplicate_keys_read_from_parquet(
    spark, at_scale, monkeypatch, tmp_path, pages
):
    monkeypatch.setattr(key_filter, "_MAX_PAGES", pages)
    schema = "k string, v int, version long"
    unchanged_rows = [("newer", 1, 9), ("other", 1, 1)]
    target_df = make_df(
        spark, schema, [("", 1, None), ("", 1, None), (None, 1, 1), *unchanged_rows]
    )
    target_df.write.parquet(path := f"{tmp_path}/stored")
    upserted_rows = [("", None, 5), (None, 2, 5), ("new", 2, 5)]
    updates_df = make_df(spark, schema, [*upserted_rows, ("newer", 2, 5)])
    merged_df = upsert(spark.read.parquet(path), updates_df, ["k"], "version")
    assert_rows(merged_df, [*unchanged_rows, *upserted_rows, ("", None, 5)])


@pytest.mark.parametrize("hot_day", ["20240102", "no day", None])
def test_price_means_avoid_skew_on_hot_day_with_null_prices(spark, at_scale, hot_day):
    is_hot = col("id") % 3 == 0
    prices_df = spark.range(0, 9000, numPartitions=24).select(
        when(is_hot, "HOT").otherwise(F.hex(col("id") % 999)).alias("ticker"),
        when(is_hot, hot_day).otherwise("20240103").alias("year_month_day"),
        when(~is_hot, 2.0).alias("adj_close"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result_df = session.materialize(with_price_means(prices_df, eager=True))
    assert largest_partition_fraction(result_df) < 0.2
    assert_rows(
        result_df.groupBy("month_mean_adj_close").count(), [(2.0, 6000), (None, 3000)]
    )


@pytest.mark.parametrize("is_scattered", [False, True])
def test_partitioned_write_shuffles_only_unclustered_or_merged_facts(
    spark, tmp_path, is_scattered
):
    numbers = sorted(
        range(ROW_COUNT), key=lambda number: number % 1000 if is_scattered else number
    )
    updates = [
        fact(0, update_id=1, val=None),
        fact(ROW_COUNT, update_id=2, val=2.0),
    ] * 2
    facts = map(fact, [0, *numbers])
    data = DataFolder(
        spark, write_data_folder(tmp_path, company_facts=facts, fact_updates=updates)
    )
    warehouse = Warehouse(spark, tmp_path / "lake", archive=data)
    table = warehouse.table(FACTS)

    def count_shuffle_records(action):
        with settings(
            spark,
            LARGE_INPUT_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "99"},
        ):
            return sum_stage_metrics(spark, action, "shuffleWriteRecords")[0]

    assert (count_shuffle_records(table.adopt_archive) > 100) == is_scattered
    assert len(list_data_files(table.path)) == 4
    assert (
        count_shuffle_records(lambda: merge_facts(warehouse, data.read("fact_updates")))
        < 250
    )
    assert_rows(
        table.read().groupBy("val").count(), [(None, 2), (1.0, ROW_COUNT - 1), (2.0, 1)]
    )
