"""Load and refresh tests on a persistent warehouse: reruns, restarts, skipped tickers and SQL."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from equilake import DataFolder, Warehouse
from equilake.catalog import jobs
from equilake.cli import main
from equilake.jobs import explore
from equilake.jobs.cleanup import RESPONSE_QUARANTINE, quarantine_invalid_responses
from equilake.jobs.intake import LOAD_LOG
from equilake.jobs.load import Loader
from equilake.jobs.refresh import refresh_facts, refresh_filings
from equilake.plans.bookmarks import filing_bookmarks, run_ingested_tickers
from equilake.plans.fetches import Period, load_plan_batches, run_fetch_requests
from equilake.quality.company_numbers import get_listed_ciks
from equilake.schemas import CONSTITUENTS, FACTS, FILINGS, PRICES, TICKER_DIRECTORY
from equilake.sources.responses import FACTS_FEED, FEEDS, SUBMISSIONS_FEED
from equilake.streaming.tables import stream_charts
from tests.support import (
    assert_rows,
    list_data_files,
    settings,
    stopped_at_move,
    write_data_folder,
)

# All companies and documents are synthetic test data.
FACT_ENTRY = {"start": "2021-01-01", "end": "2021-03-31", "val": 5, "accn": "1-1"}
FACTS_BODY = json.dumps(
    {"facts": {"us-gaap": {"Revenues": {"units": {"USD": [FACT_ENTRY]}}}}}
)
STRING_ARRAY_FIELDS = (
    "acceptanceDateTime act form fileNumber filmNumber items primaryDocDescription"
)
RECENT_FILINGS = {
    "accessionNumber": ["1-1", "1-2"],
    "filingDate": ["2021-05-01", "2021-04-01"],
    "reportDate": ["2021-03-31", ""],
    "primaryDocument": ["q.htm", None],
    **dict.fromkeys(STRING_ARRAY_FIELDS.split(), ["", ""]),
    **dict.fromkeys(["size", "isXBRL", "isInlineXBRL"], [1, 0]),
}
NOON_30_MARCH = 1_617_105_600
CHART = {
    "timestamp": [NOON_30_MARCH + 86_400 * day for day in range(4)],
    "indicators": {"adjclose": [{"adjclose": [1, 2, 3, 4]}]},
}
INDEX_HTML = "<table><tr><th>CIK<th> Symbol<tr><td>7<td>007<tr><td>8<td>HALF<tr><td>9<td>BARE</table>"
DIRECTORY = {
    "0": {"cik_str": 7, "ticker": "007"},
    "1": {"cik_str": 7, "ticker": "007.B"},
}
FILING_URL = "https://www.sec.gov/Archives/edgar/data/0000000007/11/q.htm"


def responses(*payloads):
    companies = [("007", 7), ("HALF", 8), ("BARE", 9)]
    return [
        {"response_id": cik, "ticker": ticker, "cik": cik, "payload": payload}
        for (ticker, cik), payload in zip(companies, payloads)
    ]


def submissions(recent):
    return json.dumps({"filings": {"recent": recent}})


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Write landing data: 007 is complete, HALF has truncated submissions, BARE has no filings."""
    folder = write_data_folder(
        tmp_path_factory.mktemp("landing"),
        facts_responses=responses(FACTS_BODY, FACTS_BODY, FACTS_BODY),
        submission_responses=responses(
            submissions(RECENT_FILINGS),
            submissions(RECENT_FILINGS)[:-5],
            submissions(dict.fromkeys(RECENT_FILINGS, [])),
        ),
        chart_responses=responses(json.dumps({"chart": {"result": [CHART]}})),
        reference_files=[
            {"file_id": 1, "kind": "index_html", "payload": INDEX_HTML},
            {"file_id": 2, "kind": "tickers_json", "payload": json.dumps(DIRECTORY)},
        ],
    )
    return DataFolder(spark, folder)


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    main(["load", "--data", landing.path, "--warehouse", root, "--batch-size", "1"])
    return Warehouse(spark, root)


def assert_fully_loaded(warehouse):
    facts_df = warehouse.read(FACTS).select(
        "ticker", "val", "month_window", "year_month_day"
    )
    assert_rows(facts_df, [("007", 5.0, 2, "20210331"), ("BARE", 5.0, 2, "20210331")])
    filings_df = warehouse.read(FILINGS).select("ticker", "file_url", "year_month_day")
    assert_rows(
        filings_df, [("007", FILING_URL, "20210331"), ("007", None, "20210401")]
    )
    assert_rows(
        warehouse.read(PRICES),
        [
            ("007", "20210331", 2.0, 2.0, 2.0, None, 7),
            ("007", "20210401", 3.0, 3.0, 3.0, None, 7),
        ],
    )


def test_initial_load_populates_all_five_tables(loaded):
    assert_fully_loaded(loaded)
    assert Path(loaded.table(PRICES).path, "ticker=007").is_dir()
    constituents_df = loaded.read(CONSTITUENTS).filter("symbol = '007'")
    assert_rows(
        constituents_df, [("007", None, None, None, None, None, "0000000007", None)]
    )
    for spec in (CONSTITUENTS, TICKER_DIRECTORY):
        assert len(list_data_files(loaded.table(spec).path)) == 1


def test_skipped_ticker_is_logged_with_reason(loaded):
    log_df = (
        loaded.read(LOAD_LOG)
        .filter("ticker = 'HALF'")
        .select("feed", "response_id", "outcome")
    )
    expected = [
        ("submissions", 8, "malformed"),
        ("submissions", None, "no_usable_response"),
    ]
    assert_rows(log_df.distinct(), expected)


def test_load_is_idempotent(loaded, landing):
    assert Loader(loaded, landing).load_tickers(["007", "BARE", "unknown"]).isEmpty()
    assert Loader(loaded, landing).resume().isEmpty()
    assert_fully_loaded(loaded)
    assert loaded.read(CONSTITUENTS).count() == 3


@pytest.mark.parametrize(
    "stop", [0, 2, 7], ids=["before facts", "before filings", "after prices"]
)
def test_interrupted_load_can_be_restarted(spark, warehouse, landing, stop):
    Loader(warehouse, landing).load_constituents()
    with stopped_at_move(stop):
        Loader(warehouse, landing).load_tickers(reference_lists_loaded=True)
    Loader(Warehouse(spark, warehouse.root), landing).load_tickers(
        reference_lists_loaded=True
    )
    assert_fully_loaded(warehouse)


def write_downloaded_files(folder, files, start_mtime):
    for mtime, (name, text) in enumerate(files.items(), start_mtime):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
        os.utime(folder / name, (0, mtime))


def test_incremental_land_refresh_and_query(spark, tmp_path):
    data_args = ["--data", str(tmp_path / "data")]
    warehouse_args = ["--warehouse", str(tmp_path / "lake")]
    annual_facts = FACTS_BODY.replace(
        '"2021-01-01"', '"2020-04-01", "filed": "2021-04-30"'
    )
    new_filings = submissions(
        RECENT_FILINGS | {"filingDate": ["2021-05-01", "2022-02-02"]}
    )
    first_batch = {
        "facts/007_7.json": annual_facts,
        "submissions/007_7.json": submissions(RECENT_FILINGS),
    }
    second_batch = {
        "facts/007_7.json": annual_facts.replace("5", "6"),
        "submissions/2/007_7.json": new_filings,
    }

    def land_files(files, start_mtime):
        write_downloaded_files(tmp_path / "downloads", files, start_mtime)
        main(["land", str(tmp_path / "downloads"), *data_args])

    def run_job(job):
        main(["run", job, *warehouse_args, "--output", str(tmp_path / job)])
        return spark.read.parquet(str(tmp_path / job))

    land_files(first_batch | {"lists/members.html": INDEX_HTML}, NOON_30_MARCH)
    main(["load", *data_args, *warehouse_args])
    land_files(second_batch | {"lists/members.html": INDEX_HTML}, NOON_30_MARCH + 60)
    land_files({}, 0)
    main(["refresh", *data_args, *warehouse_args])

    data = DataFolder(spark, tmp_path / "data")
    assert_rows(data.read("submission_responses").select("response_id"), [(1,), (2,)])
    assert_rows(data.read("reference_files").select("file_id"), [(2,)])
    assert_rows(run_job("filing_bookmarks"), [("007", "2022-02-02", "2021-03-31")])
    assert_rows(
        run_job("annual_statements").select("ticker", "revenues"), [("007", 6.0)]
    )


@pytest.mark.parametrize(
    "job", ["latest_fact_values", "filing_bookmarks", "facts_prices_filings"]
)
def test_job_raises_when_tables_are_missing(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no table"):
        jobs()[job](spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["run", job, "--warehouse", str(tmp_path)])


def test_job_accepts_warehouse_as_data_folder(spark, loaded):
    assert_rows(run_ingested_tickers(spark, loaded.root), [("007",)])
    assert explore.run_facts_prices_filings(spark, loaded.root).count() == 1


def test_streamed_prices_join_with_facts_and_filings(warehouse, landing):
    for feed in (FACTS_FEED, SUBMISSIONS_FEED):
        Loader(warehouse, landing).append_feed(feed)
    stream_charts(warehouse, landing.stream("chart_responses")).awaitTermination()
    joined_df = explore.facts_prices_filings(warehouse)
    assert_rows(joined_df, [("007", "Revenues", 5.0, 2.0, FILING_URL, "20210331")])


@pytest.mark.parametrize(
    ("period", "prices"),
    [
        (Period.of_days(date(2021, 3, 31), date(2021, 4, 1)), [2.0, 3.0]),
        (Period.lookback(1, datetime(2021, 3, 31, 12)), [1.0, 2.0]),
        (Period.lookback(1, datetime(2022, 4, 2, 12, 0, 1)), [4.0]),
        (Period.lookback(1, datetime(2021, 3, 30, 11, 59, 59)), []),
    ],
)
def test_load_prices_period_bounds_are_inclusive(warehouse, landing, period, prices):
    Loader(warehouse, landing).load_prices(period)
    assert_rows(warehouse.read(PRICES).select("adj_close"), zip(prices))
    assert warehouse.table(PRICES).exists() == bool(prices)


def test_cik_lookup_uses_stored_ticker_directory(spark, loaded, tmp_path):
    assert_rows(get_listed_ciks(loaded, "007.B"), [("007.B", 7, "0000000007", None, 1)])
    loader_without_references = Loader(loaded, DataFolder(spark, tmp_path))
    assert_rows(
        loader_without_references.find_companies(["007", "7"]),
        [("007", 7), ("7", None)],
    )


def test_fetch_requests_include_only_documents_needed_for_load(spark, tmp_path):
    requested_tickers = [
        "MEMBER",
        "007.B",
        "WHOLE",
        "",
        " MEMBER ",
        "member",
        "UNKNOWN",
        None,
    ]
    fully_loaded_rows = [{"ticker": "WHOLE", "cik": 3, "filing_date": "1970-01-02"}]
    folder = write_data_folder(
        tmp_path / "data",
        load_requests=[
            {"ticker": t, "requested_at": datetime(1994, 1, 19)}
            for t in requested_tickers
        ],
        constituents=[{"symbol": "MEMBER", "cik": 1}, {"symbol": "UNASKED", "cik": 2}],
        reference_files=[
            {"file_id": 1, "kind": "tickers_json", "payload": json.dumps(DIRECTORY)}
        ],
        company_filings=[
            *fully_loaded_rows,
            {"ticker": "HALF", "cik": 4, "filing_date": "1970-01-02"},
        ],
        company_facts=fully_loaded_rows,
        stock_prices=fully_loaded_rows,
    )
    lookback_query = f"period1=0&period2={24 * 366 * 86400}&interval=1d"
    select_exprs = ("feed", "ticker", "substring_index(url, '/', -1)")
    assert_rows(
        run_fetch_requests(spark, folder).selectExpr(*select_exprs),
        [
            *[
                (feed, "MEMBER", "CIK0000000001.json")
                for feed in ("facts", "submissions")
            ],
            *[
                (feed, "007.B", "CIK0000000007.json")
                for feed in ("facts", "submissions")
            ],
            *[
                ("chart", ticker, f"{ticker}?{lookback_query}")
                for ticker in ("MEMBER", "007.B")
            ],
            ("facts", "HALF", "CIK0000000004.json"),
            ("chart", "HALF", "HALF?period1=86400&period2=86400&interval=1d"),
        ],
    )
    initial_requests_df = run_fetch_requests(spark, str(tmp_path))
    assert_rows(
        initial_requests_df.select("feed"), [("index_html",), ("tickers_json",)]
    )


def test_read_ticker_facts_matches_exact_ticker_and_includes_archive(spark, tmp_path):
    facts = [{"ticker": "0010", "val": 1.0}, {"ticker": "10", "val": 2.0}]
    archive = DataFolder(
        spark, write_data_folder(tmp_path / "data", company_facts=facts)
    )
    warehouse = Warehouse(spark, tmp_path / "lake", archive=archive)
    warehouse.table(FACTS).append(warehouse.read(FACTS))
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "true"}
    ):
        result_df = explore.read_ticker_facts(warehouse, "0010")
        assert_rows(result_df.select("ticker", "val"), [("0010", 1.0)] * 2)


def test_downloaded_files_are_ingested_into_landing_tables(spark, warehouse, tmp_path):
    files_oldest_first = {
        "facts/z/007_7.json": FACTS_BODY.replace("5", "4"),
        "facts/a/007_0000000007.json": FACTS_BODY,
        "facts/A_B C_8.json": FACTS_BODY,
        "facts/notes.txt": "ignored",
        "lists/members.html": INDEX_HTML,
    }
    write_downloaded_files(tmp_path / "downloads", files_oldest_first, NOON_30_MARCH)
    main(["land", str(tmp_path / "downloads"), "--data", str(tmp_path / "data")])

    data = DataFolder(spark, tmp_path / "data")
    Loader(warehouse, data).append_feed(FACTS_FEED)
    assert_rows(
        warehouse.read(FACTS).select("ticker", "val"), [("007", 5.0), ("A_B C", 5.0)]
    )
    assert_rows(
        data.read("facts_responses").select("response_id", "cik"),
        [(1, 7), (2, 7), (3, 8)],
    )
    fetched_at = datetime(2021, 3, 30, 12, 0, 4)
    assert_rows(
        data.read("reference_files"), [(1, "index_html", fetched_at, INDEX_HTML)]
    )
    assert data.read("chart_responses").isEmpty()


def test_on_demand_ticker_reuses_responses_for_same_cik(warehouse, landing):
    appended_df = Loader(warehouse, landing).append_tickers(["007.B", "NOBODY"])
    assert_rows(
        appended_df, [("company_facts", "007.B", 1), ("company_filings", "007.B", 2)]
    )
    unmatched_df = warehouse.read(LOAD_LOG).filter("outcome = 'not_in_directory'")
    assert_rows(unmatched_df.select("ticker").distinct(), [("NOBODY",)])


def test_refresh_is_idempotent(warehouse, landing):
    assert_rows(refresh_filings(warehouse, landing), [("007", 2, 0, 0)])
    files = list_data_files(warehouse.table(FILINGS).path)
    assert_rows(refresh_filings(warehouse, landing), [("007", 0, 0, 2)])
    assert list_data_files(warehouse.table(FILINGS).path) == files

    tickers = ("007", "HALF", "BARE")
    assert_rows(
        refresh_facts(warehouse, landing), [(ticker, 1, 0, 0, 0) for ticker in tickers]
    )
    files = list_data_files(warehouse.table(FACTS).path)
    assert_rows(
        refresh_facts(warehouse, landing), [(ticker, 0, 0, 1, 0) for ticker in tickers]
    )
    assert list_data_files(warehouse.table(FACTS).path) == files
    assert_rows(warehouse.read(FACTS).select("val", "month_window"), [(5.0, 2)] * 3)


def test_invalid_response_is_quarantined_once_with_payload(warehouse, landing):
    quarantine_invalid_responses(warehouse, landing)
    quarantine_invalid_responses(warehouse, landing)
    quarantined_df = warehouse.read(RESPONSE_QUARANTINE).select("ticker", "payload")
    assert_rows(quarantined_df, [("HALF", submissions(RECENT_FILINGS)[:-5])])


def test_load_tolerates_type_mismatches_and_duplicate_json_keys(
    spark, warehouse, tmp_path
):
    chart = json.dumps({"chart": {"result": [CHART]}})
    folder = write_data_folder(
        tmp_path / "data",
        facts_responses=responses(
            FACTS_BODY,
            FACTS_BODY.replace("5", '{"odd": [5]}'),
            '{"facts": {"us-gaap": {"A": {"units": {"U": [1], "U": 2}}, "A": []}}}',
        ),
        submission_responses=responses(
            submissions(RECENT_FILINGS),
            submissions(RECENT_FILINGS | {"size": ["x", {}], "form": [1, [2]]}),
            "[]",
        ),
        chart_responses=responses(
            chart,
            chart.replace("[1,", '["x",'),
            chart.replace(str(NOON_30_MARCH), str(2**62)),
        ),
    )
    loader = Loader(warehouse, DataFolder(spark, folder))
    for feed in FEEDS:
        assert loader.append_feed(feed).filter("ticker = '007'").count() == 1


def test_missing_stored_tables_are_treated_as_empty(spark, loaded, tmp_path):
    assert run_ingested_tickers(spark, str(tmp_path)).isEmpty()
    empty_filings_df = DataFolder(spark, tmp_path).read_if_any(FILINGS.name)
    plan_df = load_plan_batches(
        loaded.read(CONSTITUENTS), empty_filings_df, batch_size=2
    )
    assert_rows(plan_df.drop("cik_padded"), [("007", 1), ("BARE", 1), ("HALF", 2)])
    with pytest.raises(FileNotFoundError):
        DataFolder(spark, tmp_path / "misspelt")


def test_bookmark_and_join_filter_by_ticker(loaded):
    bookmark_df = filing_bookmarks(loaded.read(FILINGS), "007")
    assert_rows(bookmark_df, [("007", "2021-04-01", "2021-03-31")])
    joined_df = explore.facts_prices_filings(loaded, "007")
    assert_rows(
        explore.preview(joined_df),
        [("007", "Revenues", 5.0, 2.0, FILING_URL, "20210331")],
    )
    assert explore.facts_prices_filings(loaded, "7' OR '1' = '1").isEmpty()


def test_read_by_path_preserves_tickers_as_strings(spark, loaded):
    query = f"SELECT DISTINCT ticker FROM parquet.`{loaded.table(PRICES).path}`"
    assert_rows(explore.sql(spark, query), [("007",)])
    assert explore.read_ticker_facts(loaded, "007").count() == 1
    assert explore.read_ticker_facts(loaded, "7").isEmpty()


def test_sql_is_case_insensitive_and_formats_date_keys(spark, loaded):
    explore.register_views(loaded)
    query = "SELECT format_date_key(max(YEAR_MONTH_DAY)), format_date_key(NULL) FROM Company_Filings"
    assert_rows(explore.sql(spark, query), [("2021-04-01", None)])


def test_cli_runs_camel_case_sql(spark, loaded, tmp_path):
    query = """
        SELECT Symbol, fintype, adjclose, fileURL, formatTime(f.yearMonthDay) AS day, cik10D
        FROM company_facts f JOIN stock_prices USING (ticker, yearMonthDay)
        JOIN SEC_filings USING (ticker, accessionNumber)
        JOIN ticker_sec USING (ticker) JOIN spy500 ON Symbol = ticker
    """
    output_path = str(tmp_path / "answer")
    main(
        [
            "sql",
            query,
            "--warehouse",
            loaded.root,
            "--camel-case",
            "--output",
            output_path,
        ]
    )
    expected = [("007", "Revenues", 2.0, FILING_URL, "2021-03-31", "0000000007")]
    assert_rows(spark.read.parquet(output_path), expected)


def test_cli_lists_and_runs_jobs(landing, capsys):
    main(["list"])
    assert "load_ticker_directory" in capsys.readouterr().out
    main(["run", "load_ticker_directory", "--data", landing.path])
    assert "007.B" in capsys.readouterr().out
