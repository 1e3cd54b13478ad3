"""Strict parsers for JSON and CSV documents stored in string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that it cannot collide with document content.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON `text` into a struct or a map of structs, returning null if it is malformed.

    `from_json` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array and accepted only if the second is the end sentinel.
    """
    if schema.startswith("struct<"):
        schema = schema.replace("struct<", f"struct<{_END_SENTINEL}: struct<>, ", 1)
    parsed = from_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":{{}}}}]')),
        f"array<{schema}>",
        _STRICT_JSON,
    )
    validated = F.filter(
        array(parsed),
        lambda arr: (size(arr) == 2) & get(arr, 1)[_END_SENTINEL].isNotNull(),
    )
    return get(get(validated, 0), 0)


def is_well_formed_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value, of any type."""
    parsed = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return F.slice(parsed, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def is_blank_json(text: Column) -> Column:
    """Check whether `text` is null, empty or contains only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def split_csv_records(text: Column) -> Column:
    """Split a CSV document into an array of record strings, preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_CSV_RECORD), 1)


def parse_csv_record(record: Column, schema: str) -> Column:
    """Parse an RFC 4180 record into a struct.

    The added corrupt-record field, `misfit`, is null if the record matches `schema`.
    """
    options = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    return from_csv(record, f"{schema}, misfit string", options)
