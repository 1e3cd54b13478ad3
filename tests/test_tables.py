"""Test warehouse tables: partition layout, upserts and crash recovery."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from equilake import DataFolder, Warehouse
from equilake.jobs.cleanup import compact
from equilake.jobs.merge import merge_prices, refresh_prices
from equilake.jobs.reorganize import apply_ticker_renames, write_partitioned
from equilake.schemas import FACTS, FILINGS, PRICES, VERSIONS, TableSpec, columns
from equilake.sources.layout import HIVE_DEFAULT_PARTITION
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    stopped_at_move,
    write_data_folder,
)

NOTES = TableSpec(
    "notes", columns(id="long", ticker="string", text="string"), ("id",), "ticker"
)
UNPARTITIONED_NOTES = TableSpec("list", NOTES.schema)
NOTES_SCHEMA = "id long, ticker string, text string"
INITIAL_ROWS = [(1, "A", "kept"), (2, "B", "old"), (3, "C", "moving")]
UPDATES = [(2, "B", "new"), (3, "D", "moved"), (4, "E", "added")]


def list_partition_dirs(table):
    return sorted(path.name for path in Path(table.path).iterdir() if path.is_dir())


def test_missing_table_reads_as_empty_and_empty_batch_is_noop(spark, warehouse):
    for spec in (NOTES, UNPARTITIONED_NOTES):
        table = warehouse.table(spec)
        table.append(make_df(spark, NOTES_SCHEMA, []))
        table.upsert(make_df(spark, NOTES_SCHEMA, []))
        assert not table.exists()
        assert table.read().schema == spec.schema
        assert table.read().isEmpty()


@pytest.mark.parametrize("buckets", [None, 3])
def test_edge_case_tickers_round_trip_through_append_and_upsert(
    spark, tmp_path, buckets
):
    tickers = [
        "0010",
        "1e3",
        "",
        " A ",
        "a/b",
        "50%",
        "%41",
        "x=y",
        "{a,b}",
        "[a]*",
        "..",
        "null",
    ]
    rows = [(row_id, ticker, "old") for row_id, ticker in enumerate(tickers)]
    table = Warehouse(spark, tmp_path, buckets=buckets).table(NOTES)
    table.append(make_df(spark, NOTES_SCHEMA, rows))
    table.append(make_df(spark, NOTES_SCHEMA, rows))
    assert_rows(table.read(), rows * 2)
    updated_rows = [(row_id, ticker, "new") for row_id, ticker, _ in rows]
    table.upsert(make_df(spark, NOTES_SCHEMA, updated_rows))
    assert_rows(table.read(), updated_rows * 2)


def test_null_ticker_fails_entire_append(spark, warehouse):
    table = warehouse.table(NOTES)
    with pytest.raises(PySparkException, match="has no ticker"):
        table.append(make_df(spark, NOTES_SCHEMA, [*INITIAL_ROWS, (9, None, "lost")]))
    assert not table.exists()


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(make_df(spark, NOTES_SCHEMA, INITIAL_ROWS))
    files_before = list_data_files(f"{table.path}/ticker=A")
    table.upsert(make_df(spark, NOTES_SCHEMA, UPDATES))
    assert_rows(table.read(), INITIAL_ROWS[:1] + UPDATES)
    assert list_partition_dirs(table) == [
        "ticker=A",
        "ticker=B",
        "ticker=D",
        "ticker=E",
    ]
    assert list_data_files(f"{table.path}/ticker=A") == files_before


def test_table_keeps_layout_when_reopened_with_different_bucket_count(spark, tmp_path):
    Warehouse(spark, tmp_path, buckets=2).table(NOTES).append(
        make_df(spark, NOTES_SCHEMA, INITIAL_ROWS)
    )
    table = Warehouse(spark, tmp_path, buckets=7).table(NOTES)
    table.upsert(make_df(spark, NOTES_SCHEMA, UPDATES))
    assert_rows(table.read(), INITIAL_ROWS[:1] + UPDATES)
    assert {name.partition("=")[0] for name in list_partition_dirs(table)} == {
        "ticker_bucket_of_2"
    }


@pytest.mark.parametrize("stop", range(7))
def test_interrupted_upsert_is_atomic(spark, warehouse, stop):
    warehouse.table(NOTES).append(make_df(spark, NOTES_SCHEMA, INITIAL_ROWS))
    with stopped_at_move(stop):
        warehouse.table(NOTES).upsert(make_df(spark, NOTES_SCHEMA, UPDATES))
    restarted = Warehouse(spark, warehouse.root)
    assert_rows(
        restarted.read(NOTES), INITIAL_ROWS[:1] + UPDATES if stop else INITIAL_ROWS
    )


@pytest.mark.parametrize("stop", range(4))
def test_interrupted_overwrite_loses_no_data(spark, warehouse, stop):
    table = warehouse.table(UNPARTITIONED_NOTES)
    table.overwrite(make_df(spark, NOTES_SCHEMA, INITIAL_ROWS * 2))
    with stopped_at_move(stop):
        table.overwrite(table.read().distinct())
    assert_rows(
        Warehouse(spark, warehouse.root).read(UNPARTITIONED_NOTES),
        INITIAL_ROWS if stop else INITIAL_ROWS * 2,
    )


def test_read_only_warehouse_rejects_writes_and_partial_commits(spark, warehouse):
    df = make_df(spark, NOTES_SCHEMA, INITIAL_ROWS)
    reader = Warehouse(spark, warehouse.root, read_only=True)
    with pytest.raises(PermissionError):
        reader.table(UNPARTITIONED_NOTES).append(df)
    with stopped_at_move(1):
        warehouse.table(UNPARTITIONED_NOTES).append(df)
    with pytest.raises(RuntimeError, match="half published"):
        reader.read(UNPARTITIONED_NOTES)


def test_rewrite_replaces_only_files_it_read(spark, warehouse):
    table = warehouse.table(NOTES)
    df = make_df(spark, NOTES_SCHEMA, INITIAL_ROWS)
    table.append(df)
    table.rewrite(
        df.where("ticker = 'A'"), lambda existing_df: existing_df.replace("A", "B")
    )
    assert_rows(table.read(), [(1, "B", "kept"), *INITIAL_ROWS[1:]])
    assert list_partition_dirs(table) == ["ticker=B", "ticker=C"]


@pytest.mark.parametrize("buckets", [None, 2])
def test_upsert_replaces_only_files_with_changed_rows_or_means(
    spark, tmp_path, buckets
):
    warehouse = Warehouse(spark, tmp_path, buckets=buckets, rows_per_file=1)
    days = ["20230102", "20230201", "20230403", "20230703"]

    def count_replaced_files(merge_fn, *rows):
        files_before = list_data_files(warehouse.table(PRICES).path)
        schema = (
            "ticker string, year_month_day string, adj_close double, update_id long"
        )
        merge_fn(warehouse, make_df(spark, schema, rows))
        return len(files_before - list_data_files(warehouse.table(PRICES).path))

    count_replaced_files(
        refresh_prices, *[(ticker, day, 1.0, 1) for ticker in "ABC" for day in days]
    )
    assert (
        count_replaced_files(
            merge_prices, ("A", days[3], 5.0, 2), ("B", "20240102", 2.0, 2)
        )
        == 1
    )
    new_row = ("C", "20230103", 4.0, 3)
    assert count_replaced_files(refresh_prices, new_row) == 2
    assert count_replaced_files(refresh_prices, new_row, ("A", days[3], 9.0, 1)) == 0
    means_df = (
        warehouse.table(PRICES)
        .read_partition("C")
        .drop("ticker", "year_month_day", *VERSIONS)
    )
    assert_rows(
        means_df,
        [(1.0, 2.0, 2.5), (4.0, 2.0, 2.5), (1.0, 2.0, 1.0), *[(1.0, 1.0, 1.0)] * 2],
    )
    assert warehouse.read(PRICES).count() == 14


@pytest.mark.parametrize("column", ["text", "id"])
def test_partition_column_values_round_trip(spark, warehouse, column):
    texts = [
        "4",
        "04",
        "10-K/A",
        "10-k/a",
        " ",
        "",
        None,
        "漢é",
        "x" * 999,
        "a\n",
        HIVE_DEFAULT_PARTITION,
    ]
    rows = [(row_id or None, "A", text) for row_id, text in enumerate(texts)]
    spec = TableSpec("by", NOTES.schema, partition_by=column)
    df = make_df(spark, NOTES_SCHEMA, rows)
    write_partitioned(warehouse, spec, df)
    assert_rows(write_partitioned(warehouse, spec, df), rows * 2)
    assert_rows(write_partitioned(warehouse, spec, df, "overwrite"), rows)
    assert f"{column}=4" in list_partition_dirs(warehouse.table(spec))
    for row in rows[0], rows[5], rows[6]:
        value = row[NOTES.schema.names.index(column)]
        assert_rows(warehouse.table(spec).read_partition(value), [row])


@pytest.mark.parametrize("stop", [0, 3])
def test_interrupted_ticker_rename_completes_on_rerun(spark, tmp_path, stop):
    def make_filings(*pairs):
        return [
            {"ticker": t, "accession_number": a, "update_id": int(a)} for t, a in pairs
        ]

    folder = write_data_folder(
        tmp_path / "data",
        company_filings=make_filings(
            ("OLD", "1"), ("OLD", "1"), ("X", "2"), ("X.B", "2"), ("Z", "3")
        ),
        company_facts=make_filings(("OLD", "1")),
        stock_prices=[{"ticker": "OLD", "year_month_day": ""}],
        filing_updates=make_filings(("NEW", "1"), ("Y", "2"), ("X", "3")),
    )
    data = DataFolder(spark, folder)
    warehouse = Warehouse(spark, tmp_path / "w", archive=data)
    updates_df = data.read("filing_updates")
    for spec in (FACTS, FILINGS, PRICES):
        warehouse.table(spec).adopt_archive()
    with stopped_at_move(stop):
        apply_ticker_renames(warehouse, updates_df)
    ambiguous_renames = [
        (old_ticker, "Y", 1, False, 0, 0, 0) for old_ticker in ("X", "X.B")
    ]
    pending_renames = [] if stop else [("OLD", "NEW", 1, True, 1, 2, 1)]
    assert_rows(
        apply_ticker_renames(warehouse, updates_df), ambiguous_renames + pending_renames
    )
    for spec, tickers in (FACTS, "NEW"), (PRICES, "NEW"), (FILINGS, "NEW NEW X X.B Z"):
        assert_rows(warehouse.read(spec).select("ticker"), zip(tickers.split()))


def test_small_files_are_merged_only_in_partitions_with_multiple_files(
    spark, warehouse
):
    table = warehouse.table(NOTES)
    for rows in INITIAL_ROWS, INITIAL_ROWS[1:], INITIAL_ROWS[2:]:
        table.append(make_df(spark, NOTES_SCHEMA, rows))
    files_before = list_data_files(f"{table.path}/ticker=A")
    table.merge_small_files()
    assert_rows(table.read(), INITIAL_ROWS + INITIAL_ROWS[1:] + INITIAL_ROWS[2:])
    assert (
        len(list_data_files(table.path)) == 3
        and list_data_files(f"{table.path}/ticker=A") == files_before
    )


def test_pandas_columns_are_cast_to_schema_by_name(warehouse):
    table = warehouse.table(UNPARTITIONED_NOTES)
    pdf = pd.DataFrame(
        {"text": [float("nan"), "b"], "ticker": ["007", "B"], "id": [1, None]}
    )
    table.overwrite(pdf, files=1)
    assert_rows(table.read(), [(1, "007", None), (None, "B", "b")])
    assert len(list_data_files(table.path)) == 1


def test_price_merge_preserves_month_means_and_refresh_recomputes_them(spark, tmp_path):
    existing_rows = [
        {"ticker": "A", "year_month_day": day, "adj_close": price}
        for day, price in (("20240102", 1.0), ("20240103", 3.0))
    ]
    archive = DataFolder(
        spark, write_data_folder(tmp_path / "data", stock_prices=existing_rows)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", archive=archive)
    days = ["20240102", "20240103", "20240201"]
    updates_pdf = pd.DataFrame(
        {"ticker": "A", "year_month_day": days[1:], "adj_close": [5, 9]}
    )

    def assert_prices(*expected):
        prices_df = warehouse.read(PRICES).drop("ticker", *VERSIONS)
        assert_rows(prices_df, [(day, *row) for day, row in zip(days, expected)])

    merge_prices(warehouse, updates_pdf)
    assert_prices((1.0, 2.0, 2.0), (5.0, 7.0, 2.0), (9.0, 7.0, None))
    refresh_prices(warehouse, updates_pdf)
    assert_prices((1.0, 5.0, 3.0), (5.0, 5.0, 3.0), (9.0, 5.0, 9.0))


def test_compaction_recomputes_means_without_modifying_archive(spark, tmp_path):
    existing_rows = [
        {"ticker": "A", "year_month_day": day, "adj_close": price}
        for day, price in (("20240102", 1.0), ("20240102", 1.0), ("20240103", 4.0))
    ]
    archive = DataFolder(
        spark, write_data_folder(tmp_path / "data", stock_prices=existing_rows)
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", archive=archive)
    assert_rows(compact(warehouse), [("stock_prices", "A", 3, 2, 0)])
    assert_rows(warehouse.read(PRICES).select("month_mean_adj_close"), [(2.5,), (2.5,)])
    assert archive.prices.count() == 3
