"""Performance tests for shuffle size, task sizing and file I/O. All data is synthetic."""

import json
import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, spark_partition_id

from equilake import DataFolder, Warehouse
from equilake.jobs.intake import Intake
from equilake.jobs.load import Loader
from equilake.jobs.merge import merge_prices, refresh_prices
from equilake.jobs.refresh import refresh_facts
from equilake.operators import key_filter
from equilake.operators.columns import conform
from equilake.schemas import FACTS, PRICES
from equilake.session import bounded_tasks
from equilake.sources.files import StagingArea
from equilake.sources.responses import FACTS_FEED
from equilake.sources.ticker_folders import write_ticker_partitions
from tests import support
from tests.expectations import JOBS, assert_job_result
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    make_df,
    settings,
    write_data_folder,
)

WIDE_FACTS, TEXT_LENGTH = 4000, 2000
TEXT_BYTES = WIDE_FACTS * TEXT_LENGTH


def wide_fact(number, **values):
    """Build a fact row with a long random description that resists compression."""
    return {
        "ticker": f"T{number % 4}",
        "fin_type": f"Concept{number}",
        "description": random.Random(number).randbytes(TEXT_LENGTH // 2).hex(),
        "accession_number": "1",
        "end_date": "2023-12-31",
        "val": 1.0,
    } | values


def facts_document(facts):
    def build_concept(fact):
        entry = {
            "accn": fact["accession_number"],
            "end": fact["end_date"],
            "val": fact["val"],
        }
        return {
            "description": fact["description"],
            "units": {"USD": [entry | {"val": 0}, entry]},
        }

    return json.dumps(
        {
            "facts": {
                "us-gaap": {fact["fin_type"]: build_concept(fact) for fact in facts}
            }
        }
    )


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    """Write wide facts with one duplicate, plus feeds with an unchanged, updated and new fact."""
    incoming_facts = [wide_fact(0), wide_fact(4, val=2.0), wide_fact(WIDE_FACTS)]
    return write_data_folder(
        tmp_path_factory.mktemp("wide"),
        company_facts=map(wide_fact, [*range(WIDE_FACTS), 4]),
        fact_updates=[fact | {"update_id": i} for i, fact in enumerate(incoming_facts)],
        facts_responses=[
            {
                "response_id": 1,
                "ticker": "T0",
                "payload": facts_document(incoming_facts),
            }
        ],
    )


def measure_shuffle_bytes(spark, action):
    """Run `action` with the large-input config and return the size of the shuffle files it leaves."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in block_manager.localDirs()]

    def iter_file_sizes():
        for path in [
            path for folder in local_dirs for path in folder.glob("*/shuffle_*.data")
        ]:
            try:
                yield path, path.stat().st_size
            except FileNotFoundError:
                continue

    existing_files = dict(iter_file_sizes())
    with settings(spark, LARGE_INPUT_CONF):
        action()
    return sum(size for path, size in iter_file_sizes() if path not in existing_files)


@pytest.mark.parametrize(("pages", "most_strays"), [(100, 200), (1, 10_000)])
def test_key_filter_has_no_false_negatives(spark, monkeypatch, pages, most_strays):
    monkeypatch.setattr(key_filter, "_MAX_PAGES", pages)
    df = spark.range(12_000).select("id", nullif(F.hex("id"), lit("0")).alias("key"))
    membership_filter = key_filter.KeyFilter.of(df.filter("id < 2000"), ["key"])
    candidate_ids = [row.id for row in membership_filter.possible(df).collect()]
    excluded_ids = [row.id for row in membership_filter.ruled_out(df).collect()]
    assert sorted(candidate_ids + excluded_ids) == list(range(12_000))
    assert min(excluded_ids) >= 2000 and len(candidate_ids) < 2000 + most_strays


def test_bounded_tasks_caps_partition_size_and_restores_config(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    for configured_size, expected_bytes in ("1g", 4 << 20), ("1k", 1024):
        with settings(spark, {conf_key: configured_size}):
            with bounded_tasks(spark.range(1)):
                assert spark.conf.get(conf_key) == str(expected_bytes)
            assert spark.conf.get(conf_key) == configured_size


def test_refresh_does_not_join_unaffected_facts(spark, wide_data, tmp_path):
    data = DataFolder(spark, wide_data)
    warehouse = Warehouse(spark, tmp_path, archive=data, buckets=2)

    def refresh():
        assert_rows(
            refresh_facts(warehouse, data), [("T0", 1, 1, 1, WIDE_FACTS // 4 - 2)]
        )

    assert measure_shuffle_bytes(spark, refresh) < 1.5 * TEXT_BYTES
    assert_rows(
        warehouse.read(FACTS).groupBy("val").count(), [(1.0, WIDE_FACTS), (2.0, 2)]
    )


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.mark.parametrize(
    "job",
    [
        "apply_ticker_renames",
        "load_in_cycles",
        "merge_company_facts",
        "merge_filings",
        "merge_stock_prices",
        "load_full_index",
    ],
)
def test_local_partition_writes_bypass_hadoop(spark, odd_data, job):
    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        assert_job_result(
            job, JOBS[job](spark, odd_data), support.connect_duckdb(odd_data)
        )


def test_write_ticker_partitions_matches_spark_writer(spark, tmp_path):
    tickers = [
        "",
        "é漢",
        *(f"a{chr(code)}{code}" for code in range(1, 128)),
        *["HOT"] * 11,
    ]
    df = make_df(spark, "id long, ticker string", enumerate(tickers))
    df = df.repartition(3, "ticker").sortWithinPartitions("ticker")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_ticker_partitions(df, str(tmp_path / "own"), rows_per_file=4)
    df.write.partitionBy("ticker").option("maxRecordsPerFile", 4).parquet(
        str(tmp_path / "usual")
    )

    def read_output(name):
        partition_dirs = sorted(
            path.rpartition("/")[0] for path in support.list_data_files(tmp_path / name)
        )
        return (
            partition_dirs,
            spark.read.parquet(str(tmp_path / name)).sort("id").collect(),
        )

    assert read_output("own") == read_output("usual")


def test_failed_task_attempt_output_is_not_committed(spark, tmp_path):
    orphaned_file = tmp_path / "table-attempts" / "failed" / "ticker=A" / "part.parquet"
    support.write_rows(orphaned_file, "stock_prices", [{}])
    df = make_df(spark, "id int, ticker string", [(1, "A")])
    write_ticker_partitions(df, f"{tmp_path}/table", rows_per_file=9)
    assert_rows(spark.read.parquet(f"{tmp_path}/table"), [(1, "A")])


def test_read_tickers_lists_only_requested_partitions(spark, wide_data, tmp_path):
    table = Warehouse(spark, tmp_path, archive=DataFolder(spark, wide_data)).table(
        FACTS
    )
    table.adopt_archive()
    # This file is deliberately misplaced so the test fails if its partition is listed.
    support.write_rows(
        Path(table.path, "ticker=T1", "stray=1", "part.parquet"), FACTS.name, [{}]
    )
    tickers_df = make_df(spark, "ticker string", [("T2",), ("ABSENT",), (None,)])
    assert table.read_tickers(tickers_df).count() == WIDE_FACTS // 4


@pytest.mark.parametrize(
    "job",
    [
        "stream_fact_upsert",
        "update_warehouse",
        "compact_repeated_appends",
    ],
)
def test_unchanged_facts_are_not_shuffled(spark, wide_data, job):
    def run():
        assert_job_result(
            job, JOBS[job](spark, wide_data), support.connect_duckdb(wide_data)
        )

    assert measure_shuffle_bytes(spark, run) < TEXT_BYTES / 4


def test_small_files_are_packed_into_few_tasks(spark, warehouse):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(5 * cores).select(F.hex("id").alias("ticker"))
    warehouse.table(FACTS).append(conform(df, FACTS.schema, FACTS.schema.names))
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        partition_ids = warehouse.read(FACTS).select(spark_partition_id()).collect()
    assert len(partition_ids) == 5 * cores and len(set(partition_ids)) <= cores


def test_local_publish_avoids_per_file_jvm_calls(spark, tmp_path):
    names = [str(i) for i in range(300)]
    for name in names:
        (tmp_path / name).touch()
    staging = StagingArea(spark, str(tmp_path))
    jvm_path = staging.files._path
    staging.files._path = mock.Mock(side_effect=lambda path: jvm_path(path))
    staging.publish(
        [(f"{tmp_path}/{name}", f"{tmp_path}/table/{name}") for name in names]
    )
    assert staging.files._path.call_count < 30
    assert sorted(staging.files.names(f"{tmp_path}/table")) == sorted(names)


@pytest.fixture(scope="module")
def long_prices(tmp_path_factory):
    """Write prices with long random tickers that resist compression, plus two updates."""
    prices = [
        {
            "ticker": wide_fact(n)["description"],
            "year_month_day": "20240102",
            "adj_close": 1.0,
        }
        for n in range(WIDE_FACTS)
    ]
    new_price = prices[0] | {"year_month_day": "20240103", "adj_close": 3.0}
    updates = [prices[0] | {"update_id": 1}, new_price | {"update_id": 2}]
    folder = tmp_path_factory.mktemp("long")
    return write_data_folder(folder, stock_prices=prices, price_updates=updates)


@pytest.mark.parametrize(
    ("merge", "passes"), [(refresh_prices, 4), (merge_prices, 0.25)]
)
def test_price_merge_does_not_join_unaffected_rows(
    spark, long_prices, tmp_path, merge, passes
):
    data = DataFolder(spark, long_prices)
    warehouse = Warehouse(spark, tmp_path, archive=data, buckets=1)
    warehouse.table(PRICES).adopt_archive()
    updates_df = data.read("price_updates")
    assert (
        measure_shuffle_bytes(spark, lambda: merge(warehouse, updates_df))
        < passes * TEXT_BYTES
    )
    means_df = warehouse.read(PRICES).groupBy("quarter_mean_adj_close").count()
    assert_rows(means_df, [(1.0, WIDE_FACTS - 1), (2.0, 2)])


@pytest.fixture(scope="module")
def padded_data(odd_data, tmp_path_factory):
    """Copy the edge-case data, splitting facts and prices into 12 files each.

    An unused column pads each of these files to 3 MB.
    """
    folder = tmp_path_factory.mktemp("padded")
    for path in Path(odd_data).glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem not in (FACTS.name, PRICES.name):
            pq.write_table(table, folder / path.name)
            continue
        (folder / path.name).mkdir()
        for file_index in range(12):
            part = table.take(list(range(file_index, len(table), 12)))
            padding = pa.array([random.randbytes(3 << 20), *[None] * (len(part) - 1)])
            padded = part.append_column("padding", padding)
            pq.write_table(padded, folder / path.name / f"{file_index}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "fact_growth_year_on_year",
        "price_adjustment_events",
        "readjusted_prices",
        "stream_restatement_alerts",
    ],
)
def test_task_count_scales_with_table_size(spark, padded_data, job):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    single_core_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    sc.setLocalProperty("spark.jobGroup.id", job)
    try:
        with settings(spark, single_core_conf):
            assert_job_result(
                job, JOBS[job](spark, padded_data), support.connect_duckdb(padded_data)
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 12


@pytest.mark.parametrize("job", ["merge_stock_prices"])
def test_full_table_scans_do_not_build_file_index(spark, odd_data, job):
    load_patch = mock.patch.object(DataFrameReader, "load", side_effect=AssertionError)
    with load_patch, settings(spark, LARGE_INPUT_CONF):
        assert_job_result(
            job, JOBS[job](spark, odd_data), support.connect_duckdb(odd_data)
        )


def test_read_columns_matches_spark_reader(spark, warehouse):
    tickers = ["", "007", "é漢", " A ", "a/b", "%41", "x=y", "a+b", *["HOT"] * 24]
    rows = [(ticker, str(i), i / 2 or None) for i, ticker in enumerate(tickers)]
    df = make_df(spark, "ticker string, year_month_day string, adj_close double", rows)
    table = warehouse.table(PRICES)
    df.write.partitionBy("ticker").option("maxRecordsPerFile", 1).parquet(table.path)
    table.append(conform(df, PRICES.schema, PRICES.schema.names))
    for columns in PRICES.schema.names, ["ticker"], ["update_id", "adj_close"]:
        assert_rows(
            table.read_columns(columns), table.read().select(*columns).collect()
        )
    joined_df = table.read_columns(["ticker"]).join(
        table.read_columns(PRICES.key), "ticker"
    )
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in support.get_final_plan(joined_df)
    hot_partitions_df = (
        table.read_columns(["ticker"])
        .filter("ticker = 'HOT'")
        .select(spark_partition_id())
    )
    assert hot_partitions_df.distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_publish_avoids_per_directory_jvm_calls(spark, tmp_path):
    names = [str(i) for i in range(300)]
    for name in names:
        (tmp_path / name).touch()
    staging = StagingArea(spark, str(tmp_path))
    jvm_path = staging.files._path
    staging.files._path = mock.Mock(side_effect=lambda path: jvm_path(path))
    staging.publish(
        [(f"{tmp_path}/{name}", f"{tmp_path}/table/{name}/part") for name in names]
    )
    assert staging.files._path.call_count < 30
    assert len(staging.files.names(f"{tmp_path}/table", depth=2)) == len(names)


@pytest.mark.parametrize(
    ("job", "passes"), [("price_adjustment_events", 0.25), ("readjusted_prices", 1.5)]
)
def test_closing_prices_without_updates_are_not_joined(spark, long_prices, job, passes):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run():
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"closes of {job}")
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
                row_count = JOBS[job](spark, long_prices).count()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        # Stage metrics also cover shuffles whose files Spark has already cleaned up.
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds
        }
        stages = map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
        assert (
            sum(stage.shuffleWriteRecords() for stage in stages) < passes * WIDE_FACTS
        )
        assert row_count == (WIDE_FACTS if job == "readjusted_prices" else 0)

    assert measure_shuffle_bytes(spark, run) < passes * TEXT_BYTES


def test_small_responses_are_packed_into_few_tasks_unless_batch_size_is_set(
    spark, warehouse, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    payload = facts_document([wide_fact(0)])
    responses = [
        {"response_id": n, "ticker": f"T{n}", "payload": payload}
        for n in range(48 * cores)
    ]
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", facts_responses=responses)
    )
    intake = Intake.of(data, FACTS_FEED)
    for loader, num_tasks in (Loader(warehouse, data), cores), (
        Loader(warehouse, data, 16),
        3 * cores,
    ):
        payloads_df = intake.payloads(loader.batch_size)
        assert (payloads_df.rdd.getNumPartitions(), payloads_df.count()) == (
            num_tasks,
            len(responses),
        )


def test_initial_load_builds_file_index_only_for_unpartitioned_tables(spark, odd_data):
    job = "load_full_index"
    original_load = DataFrameReader.load
    with mock.patch.object(
        DataFrameReader, "load", autospec=True, side_effect=original_load
    ) as mock_load:
        assert_job_result(
            job, JOBS[job](spark, odd_data), support.connect_duckdb(odd_data)
        )
    folders = [Path(call.kwargs["basePath"]).name for call in mock_load.call_args_list]
    assert {folder.rpartition("-")[2] for folder in folders} == {
        "constituents",
        "load_log",
    }


def test_stored_periods_without_updates_are_not_joined(spark, tmp_path):
    def make_fact(number, **values):
        concept = wide_fact(number)["description"]
        return wide_fact(
            number, fin_type=concept, description=None, filed="2024-02-01", **values
        )

    job = "stream_restatement_alerts"
    updates = [make_fact(n, update_id=n, val=n) for n in range(4)]
    folder = write_data_folder(
        tmp_path, company_facts=map(make_fact, range(WIDE_FACTS)), fact_updates=updates
    )

    def run():
        assert_rows(JOBS[job](spark, folder).select("update_id"), [(0,), (2,), (3,)])

    assert measure_shuffle_bytes(spark, run) < 1.5 * TEXT_BYTES
