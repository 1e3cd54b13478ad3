"""Test that operators return the same rows when shuffle output is lost and recomputed."""

import threading
from contextlib import contextmanager

import pytest

from equilake.llm.exact_dedup import find_exact_duplicates, run_exact_dedup
from equilake.llm.exact_dedup_sql import EXACT_DEDUP
from equilake.llm.jaccard_join import run_jaccard_join
from equilake.llm.substring_dedup import run_substring_dedup
from equilake.llm.warc import run_warc_round_trip
from tests.llm.corpora import documents, connect_duckdb_with_documents, random_text
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, assert_rows, settings


@contextmanager
def losing_shuffle_files(spark):
    """Simulate worker loss on this host once per job, and yield the set of affected job IDs."""
    spark_context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = spark_context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.02):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                spark_context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "run",
    [run_exact_dedup, run_jaccard_join, run_substring_dedup, run_warc_round_trip],
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_data, run):
    data_dir = sample_data / "sf0.01"
    expected = run(spark, data_dir).collect()
    with settings(spark, LARGE_INPUT_CONF), losing_shuffle_files(
        spark
    ) as affected_job_ids:
        assert_rows(run(spark, data_dir), expected)
    assert affected_job_ids


def test_shuffle_retry_does_not_drop_or_duplicate_skewed_rows(spark):
    rows = [(n, random_text(n, 5) if n % 3 else "Hot text") for n in range(600)] + [
        (None, None)
    ] * 300
    docs = documents(spark, rows)
    connection = connect_duckdb_with_documents(docs)
    with settings(spark, LARGE_INPUT_CONF), losing_shuffle_files(spark):
        assert_matches_sql(find_exact_duplicates(docs), connection, EXACT_DEDUP)
