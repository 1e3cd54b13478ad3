"""Streaming tests with out-of-order input, one file per batch, and a replay after restart."""

from datetime import datetime
from pathlib import Path

import pytest

from equilake import DataFolder, Warehouse
from equilake.cli import STREAMS
from equilake.jobs.cleanup import RESPONSE_QUARANTINE
from equilake.schemas import FACTS, FILINGS, PRICES
from equilake.streaming import monitors, tables
from tests.expectations import get_reference_sql
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    settings,
    write_data_folder,
    write_rows,
)

# Maps each stream to its output table and the job whose reference SQL defines the expected result.
STREAM_OUTPUTS = {
    "prices": (PRICES, "stream_price_upsert"),
    "filings": (FILINGS, "stream_filing_upsert"),
    "facts": (FACTS, "stream_fact_upsert"),
    "charts": (PRICES, "stream_chart_ingest"),
    "bookmarks": (tables.BOOKMARKS, "stream_filing_bookmarks"),
    "latest-facts": (tables.LATEST_FACTS, "stream_latest_facts"),
    "restatements": (monitors.RESTATEMENT_ALERTS, "stream_restatement_alerts"),
    "linked-facts": (monitors.LINKED_FACTS, "stream_facts_with_filings"),
    "filing-lag": (monitors.FILING_LAG, "stream_filing_lag"),
    "price-moves": (monitors.PRICE_MOVE_ALERTS, "stream_price_move_alerts"),
}


def delete_last_checkpoint_commit(warehouse):
    """Simulate a failure after a batch's output is written but before its checkpoint commit."""
    (commits_dir,) = Path(warehouse.root).glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def outcomes(run_cases, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(seed=2)
    root = tmp_path_factory.mktemp("streams")
    full_data_dir = write_data_folder(root / "whole", **rows_by_table)

    def run_stream_case(spark, name):
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        (start_query, *feeds), (spec, job) = STREAMS[name], STREAM_OUTPUTS[name]
        folder = root / name
        # The reference SQL for charts assumes an initially empty price table.
        archive = None if name == "charts" else DataFolder(spark, full_data_dir)
        warehouse = Warehouse(spark, folder / "warehouse", archive=archive)

        def write_and_process_parts(*parts):
            for feed in feeds:
                for part in parts:
                    path = folder / f"{feed}.parquet" / f"{part}.parquet"
                    write_rows(path, feed, rows_by_table[feed][part::3])
            streams = [
                DataFolder(spark, folder).stream(feed, files_per_batch=1)
                for feed in feeds
            ]
            start_query(warehouse, *streams).awaitTermination()

        write_and_process_parts(0, 1)
        delete_last_checkpoint_commit(warehouse)
        write_and_process_parts(2)

        db = connect_duckdb(full_data_dir)
        statement = get_reference_sql(job)
        assert_matches_sql(
            warehouse.read(spec).select(db.sql(statement).columns), db, statement
        )
        if name == "charts":
            rejected_rows = db.sql(get_reference_sql("rejected_responses")).fetchall()
            quarantined_df = warehouse.read(RESPONSE_QUARANTINE).select(
                "feed", "response_id"
            )
            assert_rows(
                quarantined_df, [row[:2] for row in rejected_rows if row[0] == "chart"]
            )

    return run_cases(test_result_is_that_of_one_batch, run_stream_case)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_that_of_one_batch(outcomes, name):
    outcomes[(name,)].result()


def test_stream_join_salts_are_stable_when_shuffle_partitions_change(
    spark, warehouse, tmp_path
):
    update = {
        "fetched_at": datetime(2024, 1, 1),
        "ticker": "A",
        "accession_number": "1",
    }
    write_rows(
        tmp_path / "filing_updates.parquet",
        "filing_updates",
        [update | {"update_id": 1}],
    )
    for run, partitions in enumerate(["1", "100"]):
        facts = [update | {"update_id": 20 * run + n} for n in range(20)]
        write_rows(
            tmp_path / "fact_updates.parquet" / f"{run}.parquet", "fact_updates", facts
        )
        streams = map(
            DataFolder(spark, tmp_path).stream, ("fact_updates", "filing_updates")
        )
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            monitors.stream_facts_with_filings(warehouse, *streams).awaitTermination()
    assert_rows(
        warehouse.read(monitors.LINKED_FACTS).select("fact_update_id"), zip(range(40))
    )
