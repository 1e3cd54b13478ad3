"""Parsers for landed reference lists: index member pages and the JSON or CSV ticker directory.

Every parser returns `file_id` and `position` columns, which together define the source order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    map_values,
    posexplode,
    transform,
)

from equilake.functions.documents import split_csv_records, parse_csv_record, parse_json
from equilake.functions.html_tables import clean_column_name, first_html_table
from equilake.functions.identifiers import padded_cik
from equilake.operators.columns import evaluate_once
from equilake.operators.keyed import first_per_key
from equilake.session import shuffle_partitions

LISTED_ORDER = ("file_id", "position")

# Maps the cleaned headers of an index page to columns of the constituents table.
_INDEX_HEADERS = {
    "Symbol": "symbol",
    "Security": "security_name",
    "GICS_Sector": "sector",
    "GICS_Sub_Industry": "sub_industry",
    "Headquarters_Location": "headquarters_location",
    "Date_added": "date_added",
    "CIK": "cik",
    "Founded": "founded",
}
_DIRECTORY_JSON_SCHEMA = (
    "map<string, struct<cik_str: bigint, ticker: string, title: string>>"
)
_DIRECTORY_CSV_SCHEMA = "cik_str string, ticker string, title string"
_DIRECTORY_CSV_HEADER = "cik_str,ticker,title"


def _filter_by_kind(reference_files: DataFrame, kind: str) -> DataFrame:
    return reference_files.filter(col("kind") == kind).select("file_id", "payload")


def parse_index_members(reference_files: DataFrame) -> DataFrame:
    """Parse the data rows of the first HTML table on each index page.

    Columns are matched by header, so a page may reorder or omit them.
    """

    def get_cell(header: str) -> Column:
        return get("cells", array_position("headers", header).cast("int") - 1)

    # Repartition because pages compress so well that one file split can take minutes to parse.
    num_partitions = shuffle_partitions(reference_files.sparkSession)
    pages = _filter_by_kind(reference_files, "index_html").repartition(
        num_partitions, "file_id"
    )
    tables = evaluate_once(pages, rows=first_html_table(col("payload")))
    return (
        tables.withColumn("headers", transform(get("rows", 0), clean_column_name))
        .select("file_id", "headers", posexplode("rows").alias("position", "cells"))
        .filter(col("position") > 0)
        .select(
            *LISTED_ORDER,
            *[get_cell(header).alias(name) for header, name in _INDEX_HEADERS.items()],
        )
        .withColumn("cik", padded_cik(col("cik")))
    )


def directory_from_json(reference_files: DataFrame) -> DataFrame:
    """Parse well-formed JSON directories into one row per entry, even if fields are missing."""
    entries = map_values(parse_json(col("payload"), _DIRECTORY_JSON_SCHEMA))
    return (
        _filter_by_kind(reference_files, "tickers_json")
        .select("file_id", posexplode(entries).alias("position", "entry"))
        .select(
            *LISTED_ORDER,
            "entry.*",
            padded_cik(col("entry.cik_str")).alias("cik_padded"),
        )
    )


def directory_from_csv(reference_files: DataFrame) -> DataFrame:
    """Parse the CSV exports, keeping records that have three fields and a valid CIK.

    Files that don't start with the expected header, such as maintenance pages, are skipped.
    """
    lines = (
        _filter_by_kind(reference_files, "tickers_csv")
        .filter(col("payload").rlike(rf"\A{_DIRECTORY_CSV_HEADER}\r?\n"))
        .select(
            "file_id",
            posexplode(split_csv_records(col("payload"))).alias("position", "line"),
        )
        .filter((col("position") > 0) & (col("line") != ""))
    )
    return (
        evaluate_once(
            lines, record=parse_csv_record(col("line"), _DIRECTORY_CSV_SCHEMA)
        )
        .select(
            *LISTED_ORDER,
            "record.*",
            padded_cik(col("record.cik_str")).alias("cik_padded"),
        )
        .filter(col("misfit").isNull() & col("cik_padded").isNotNull())
        .withColumn("cik_str", col("cik_padded").cast("long"))
        .drop("misfit")
    )


def get_ticker_ciks(directory: DataFrame) -> DataFrame:
    """Return each ticker's `cik` and `title` from its first entry with a non-null CIK."""
    entries_with_cik = directory.filter(col("cik_str").isNotNull())
    first_entries = first_per_key(entries_with_cik, ["ticker"], LISTED_ORDER)
    return first_entries.select("ticker", col("cik_str").alias("cik"), "title")
