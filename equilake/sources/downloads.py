"""Ingest a directory of downloaded documents into the landing tables read by the load jobs.

Expected layout (subdirectories are searched recursively, so each fetch can have its own):

    facts/<ticker>_<cik>.json    submissions/<ticker>_<cik>.json    chart/<ticker>.json
    lists/*.html (index pages)   lists/*.json and lists/*.csv (the ticker directory)
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_dt_interval,
    make_valid_utf8,
    regexp_extract,
    unix_seconds,
)

from equilake.operators.columns import conform, empty_frame
from equilake.operators.keyed import broadcast_if_small, filter_to_batch_range
from equilake.operators.ordering import with_position
from equilake.schemas import INPUT_SCHEMAS, TableSpec, columns
from equilake.session import materialize
from equilake.sources.files import Files
from equilake.sources.responses import FEEDS
from equilake.sources.table import Table
from equilake.sources.warehouse import Warehouse

# Maps each file extension to its kind of reference list.
_LIST_KINDS = {"html": "index_html", "json": "tickers_json", "csv": "tickers_csv"}
# These columns uniquely identify a download and sort downloads oldest first.
_FILE_METADATA_FIELDS = columns(modificationTime="timestamp", path="string")


def land_downloads(spark: SparkSession, downloads_dir: str, data_dir: str) -> None:
    """Ingest new files into the three response tables and `reference_files` in `data_dir`.

    A file's modification time is used as its fetch time, and it is re-ingested only if that
    changes. IDs continue from the current maximum. Files with unrecognized names are ignored.
    """
    if not Files(spark, downloads_dir).exists(downloads_dir):
        raise FileNotFoundError(f"There is no folder {downloads_dir}.")

    for feed in FEEDS:
        table = _landing_table(spark, data_dir, feed.table)
        has_cik = "cik" in INPUT_SCHEMAS[feed.table].names
        pattern = r"/([^/]+)_([0-9]{1,10})\.json\z" if has_cik else r"/([^/]+)\.json\z"
        responses = _read_new_documents(
            table.read(), f"{downloads_dir}/{feed.name}", pattern, "response_id"
        )
        if has_cik:
            responses = responses.withColumn("cik", regexp_extract("path", pattern, 2))
        _append_atomically(
            table, responses.withColumn("ticker", regexp_extract("path", pattern, 1))
        )

    table = _landing_table(spark, data_dir, "reference_files")
    pattern = rf"\.({'|'.join(_LIST_KINDS)})\z"
    new_lists = _read_new_documents(
        table.read(), f"{downloads_dir}/lists", pattern, "file_id"
    )
    with_extension = new_lists.withColumn("kind", regexp_extract("path", pattern, 1))
    # All files of a kind form the current list, so upsert by path to replace re-fetched files.
    unchanged = table.read().join(new_lists.select("path"), "path", "left_anti")
    table.overwrite(
        unchanged.unionByName(with_extension.replace(_LIST_KINDS, subset="kind"))
    )


def land_responses(responses: DataFrame, data_dir: str, table_name: str) -> None:
    """Append fetched `responses` to a landing table, skipping any `response_id` already in it."""
    table = _landing_table(responses.sparkSession, data_dir, table_name)
    existing_ids = filter_to_batch_range(
        table.read().select("response_id"), responses, "response_id"
    )
    _append_atomically(
        table,
        responses.join(broadcast_if_small(existing_ids), "response_id", "left_anti"),
    )


def _landing_table(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    spec = TableSpec(
        f"{table_name}.parquet",
        columns(INPUT_SCHEMAS[table_name], _FILE_METADATA_FIELDS),
    )
    return Warehouse(spark, data_dir).table(spec)


def _append_atomically(table: Table, df: DataFrame) -> None:
    """Append `df` atomically. The first call creates the table even if `df` is empty."""
    conformed = conform(
        df, table.spec.schema, optional=["http_status", *_FILE_METADATA_FIELDS.names]
    )
    if table.exists():
        table.append(conformed)
    else:
        table.overwrite(conformed)


def _read_new_documents(
    landed: DataFrame, directory: str, pattern: str, id_column: str
) -> DataFrame:
    """Read the metadata, `payload` and UTC `fetched_at` of matching files not yet in `landed`."""
    spark = landed.sparkSession
    metadata_cols = _FILE_METADATA_FIELDS.names
    files = empty_frame(spark, columns(_FILE_METADATA_FIELDS, content="binary"))
    if Files(spark, directory).exists(directory):
        files = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    files = files.filter(col("path").rlike(pattern))
    new_files = files.select(*metadata_cols).join(landed, metadata_cols, "left_anti")
    next_id = (landed.agg(F.max(id_column)).first()[0] or 0) + 1
    positions = materialize(
        with_position(new_files, [], metadata_cols).select("path", "position")
    )
    fetched_at = expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        secs=unix_seconds("modificationTime")
    )
    return files.join(broadcast_if_small(positions), "path").select(
        *metadata_cols,
        (col("position") + next_id).alias(id_column),
        fetched_at.alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("payload"),
    )
