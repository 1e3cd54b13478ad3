"""Write web pages as WARC archives, and read archives back with their segments reassembled.

A long record is stored as a first segment and continuation records, which may span multiple
files. Only segmented records are shuffled on read: they are grouped by origin ID, sorted by segment
number and validated against the total length. The chunked transfer encoding is then decoded.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import repeat
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    assert_true,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    min_by,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from equilake.llm.binary_files import OutputFolder, read_files
from equilake.llm.corpus import (
    Row,
    prepare_lookup_join,
    map_rows,
    read_table,
    sanitize_text,
)
from equilake.llm.warc_format import (
    FormatError,
    http_payload,
    http_response,
    read_records,
    sha1_base32,
    parse_non_negative_int,
    write_record,
)
from equilake.operators.keyed import skew_join, first_per_key, union_all
from equilake.session import materialize, new_scratch_path

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# URI reserved characters, plus the percent-encoding escape character.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

_SEGMENT_SCHEMA = """origin string, number long, total long, block binary, file string,
               fields array<array<string>>"""
_RECORD_SCHEMA = """record_id string, record_type string, page_id string, target_uri string, date string,
              refers_to_record string, payload binary, payload_digest string, file string,
              problem string"""


@dataclass(frozen=True)
class SizeLimits:
    """Size thresholds in bytes for file rollover, record segmentation and HTTP chunking."""

    file: int = 8 << 20
    segment: int = 16 << 10
    chunk: int = 4 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    least_revisit_bytes: int = 0,
    sizes: SizeLimits = SizeLimits(),
) -> int:
    """Write a WARC record for each row (`page_id`, `url`, `html`) and return the number of files.

    Payloads of at least `least_revisit_bytes` are deduplicated: the row with the largest `page_id`
    is written as a response, and the others as revisits of it. A null html becomes an empty payload,
    a null url becomes `about:blank`, and a null page ID sorts lowest. The record ID is a hash of the
    row and serves as the tiebreaker, so duplicate rows produce identical records. Other columns are
    ignored, and empty input produces no files.
    """
    output = OutputFolder.create(pages.sparkSession, output_dir, ".warc.gz")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
        members = (
            member for row in rows for member in _to_gzip_members(row, date, sizes)
        )
        for file_index, content in enumerate(_pack_members(members, sizes.file)):
            yield {"file": output.write(file_index, content)}

    captures = _build_captures(pages)
    revisits = _find_revisits(
        captures.filter(F.length("payload") >= least_revisit_bytes)
    )
    records = captures.drop("content").join(
        prepare_lookup_join(revisits), "record_id", "left"
    )
    sorted_records = records.sortWithinPartitions("page_id", "record_id")
    return map_rows(sorted_records, write_partition, "file string").count()


def _build_captures(pages: DataFrame) -> DataFrame:
    row_hash = md5(to_json(struct("page_id", "url", "content")))
    uuid_format = lit("^(.{8})(.{4}).(.{3}).(.{3})(.{12})"), lit(
        "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        pages.select(
            col("page_id").cast("long").alias("page_id"),
            sanitize_text("url").alias("url"),
            sanitize_text("html").cast("binary").alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", regexp_replace(row_hash, *uuid_format))
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the ID and URL of the record that stores it."""
    digests = materialize(captures.drop("payload"))
    latest = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicates = (
        digests.groupBy("content").agg(latest, count("*").alias("n")).filter("n > 1")
    )
    return (
        skew_join(digests, duplicates, ["content"], spread=col("record_id"))
        .filter("record_id != original.record_id")
        .select("record_id", "original.record_id", "original.url")
        .toDF("record_id", "original_id", "original_url")
        .distinct()
    )


def _to_gzip_members(row: Row, date: str, sizes: SizeLimits) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(row['payload'])}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original_id"] is None:
        return write_record(
            headers, http_response(row["payload"], sizes.chunk), sizes.segment
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": row["original_id"],
        "WARC-Refers-To-Target-URI": _encode_uri(row["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return write_record(headers, http_response(None, sizes.chunk), sizes.segment)


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) or "about:blank"


def _pack_members(members: Iterable[bytes], target_bytes: int) -> Iterator[bytearray]:
    buffer = bytearray()
    for member in members:
        buffer += member
        if len(buffer) >= target_bytes:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `*.warc` and `*.warc.gz` files as one row per record. Each task loads one file at a time.

    `payload` is the HTTP body, or the raw block for non-HTTP records, and `payload_digest` is its
    Base32-encoded SHA-1. Both are null for revisits. Corrupt records are never dropped silently:
    `problem` reports missing segments, a length mismatch, malformed chunks or a digest mismatch.
    A truncated file yields its valid records followed by one row with the problem `broken archive`.
    Duplicate records are preserved, segmented or not; an extra copy of a single segment is ignored.
    """
    archives = read_files(spark, input_dir, "*.{warc,warc.gz}")
    segments = array_distinct(sort_array(collect_set(struct("number", "block"))))
    first = min_by(struct("fields", "file"), struct("number", "file")).alias("first")
    grouped = (
        map_rows(archives, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            segments.alias("parts"),
            F.max("total").alias("total"),
            count("*").alias("n"),
            first,
        )
    )
    is_complete = expr("total IS NOT NULL AND parts.number = sequence(1L, size(parts))")
    length = aggregate(
        "parts.block", lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    error = when(~is_complete, "missing segments").when(
        length != grouped.total, "wrong length"
    )
    copies = expr("n DIV size(parts)").alias("copies")
    validated = grouped.select(
        "origin", "first.*", "parts.block", error.alias("problem"), copies
    )
    # Parsing the files twice is cheaper than caching or shuffling all records.
    unsegmented = map_rows(archives, _read_unsegmented_records, _RECORD_SCHEMA)
    records = unsegmented.union(
        map_rows(validated, _reassemble_segments, _RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def _read_unsegmented_records(archives: Iterator[Row]) -> Iterator[Row]:
    for archive in archives:
        try:
            for headers, block in read_records(archive["content"]):
                if "warc-segment-number" not in headers:
                    yield _extract_metadata(
                        headers, archive["file"]
                    ) | _extract_payload(headers, block)
        except FormatError as error:
            yield {"file": archive["file"], "problem": str(error)}


def _read_segments(archives: Iterator[Row]) -> Iterator[Row]:
    for archive in archives:
        try:
            for headers, block in read_records(archive["content"]):
                if "warc-segment-number" in headers:
                    record_id = headers.get("warc-record-id")
                    yield {
                        "origin": headers.get("warc-segment-origin-id", record_id),
                        "number": parse_non_negative_int(
                            headers["warc-segment-number"]
                        ),
                        "total": parse_non_negative_int(
                            headers.get("warc-segment-total-length")
                        ),
                        "block": block,
                        "file": archive["file"],
                        "fields": list(headers.items()),
                    }
        except FormatError:
            continue  # _read_unsegmented_records reports the error for this file.


def _reassemble_segments(groups: Iterator[Row]) -> Iterator[Row]:
    for group in groups:
        headers = dict(group["fields"])
        record = _extract_metadata(headers, group["file"]) | {
            "record_id": group["origin"]
        }
        if group["problem"]:
            record |= {"problem": group["problem"]}
        else:
            record |= _extract_payload(headers, b"".join(group["block"]))
        yield from repeat(record, group["copies"])


def _extract_metadata(headers: dict[str, str], file: str) -> Row:
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": headers.get("page-id"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "file": file,
    }


def _extract_payload(headers: dict[str, str], block: bytes) -> Row:
    if headers.get("warc-type") == "revisit":
        return {}
    try:
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = http_payload(block) if is_http else block
    except FormatError as error:
        return {"problem": str(error)}
    digest = sha1_base32(payload)
    algorithm, _, expected = headers.get("warc-payload-digest", "").partition(":")
    is_mismatch = (
        algorithm == "sha1"
        and len(expected) == len(digest)
        and expected.upper() != digest
    )
    digest_error = "wrong digest" if is_mismatch else None
    return {"payload": payload, "payload_digest": digest, "problem": digest_error}


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's `columns` from its original, and add the original's page ID as `refers_to`.

    These columns are null if the original is missing. `records` is scanned multiple times, so drop
    the payload first if it isn't needed.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = skew_join(
        records.filter(is_revisit).drop(*columns),
        first_per_key(
            originals.dropna(subset="refers_to_record"), ["refers_to_record"], columns
        ),
        ["refers_to_record"],
        "left",
        spread=col("record_id"),
    )
    return union_all(records.filter(~is_revisit), resolved)


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC, then read back its payload size, digest and record type."""
    archive_dir = new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    assertion = assert_true(col("problem").isNull(), concat_ws(": ", "file", "problem"))
    records = read_archives(spark, archive_dir).filter(assertion.isNull())
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    columns = ["payload_bytes", "payload_digest"]
    return resolve_revisits(metadata, columns).select(
        "page_id", *columns, "record_type", "refers_to"
    )
