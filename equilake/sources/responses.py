"""Validate and flatten the landed responses of the facts, submissions and chart feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    explode,
    forall,
    get,
    lit,
    map_entries,
    posexplode,
    when,
)

from equilake.functions.dates import to_date_key, utc_day
from equilake.functions.documents import is_blank_json, is_well_formed_json, parse_json
from equilake.operators.columns import evaluate_once
from equilake.schemas import FILING_FIELDS

_FACT_ENTRY_SCHEMA = (
    "struct<start: string, end: string, val: double, accn: string, fy: int, fp: string,"
    " form: string, filed: string, frame: string>"
)
_CONCEPT_SCHEMA = f"struct<label: string, description: string, units: map<string, array<{_FACT_ENTRY_SCHEMA}>>>"

# Maps the parallel arrays of a submissions document to filing columns.
_FILING_ARRAYS = {
    "accessionNumber": "accession_number",
    "filingDate": "filing_date",
    "reportDate": "report_date",
    "acceptanceDateTime": "acceptance_date_time",
    "act": "act",
    "form": "form",
    "fileNumber": "file_number",
    "filmNumber": "film_number",
    "items": "item_codes",
    "size": "size_bytes",
    "isXBRL": "is_xbrl",
    "isInlineXBRL": "is_inline_xbrl",
    "primaryDocument": "primary_document",
    "primaryDocDescription": "primary_doc_description",
}
_RECENT_FILINGS_SCHEMA = ", ".join(
    f"{array}: array<{FILING_FIELDS[column].dataType.simpleString()}>"
    for array, column in _FILING_ARRAYS.items()
)
_CHART_SCHEMA = (
    "struct<timestamp: array<bigint>,"
    " indicators: struct<adjclose: array<struct<adjclose: array<double>>>>>"
)


@dataclass(frozen=True)
class Feed:
    """A source of JSON documents and the landing table for its responses.

    `outline` is a subset of `schema` that is sufficient for `is_complete` and faster to parse.
    """

    name: str
    table: str
    schema: str
    is_complete: Callable[[Column], Column]
    outline: str | None = None


def _concepts(document: Column) -> Column:
    return document["facts"]["us-gaap"]


def _filing_arrays(document: Column) -> list[Column]:
    recent_filings = document["filings"]["recent"]
    return [
        recent_filings[array].alias(column) for array, column in _FILING_ARRAYS.items()
    ]


def _chart_arrays(document: Column) -> list[Column]:
    chart = get(document["chart"]["result"], 0)
    adj_closes = get(chart["indicators"]["adjclose"], 0)["adjclose"]
    return [chart["timestamp"].alias("seconds"), adj_closes.alias("adj_close")]


def _have_equal_lengths(arrays: list[Column]) -> Column:
    first_length, *other_lengths = map(array_size, arrays)
    return forall(F.array(*other_lengths), lambda length: length == first_length)


FACTS_FEED = Feed(
    "facts",
    "facts_responses",
    f"struct<facts: struct<`us-gaap`: map<string, {_CONCEPT_SCHEMA}>>>",
    lambda document: _concepts(document).isNotNull(),
    outline="struct<facts: struct<`us-gaap`: struct<>>>",
)
SUBMISSIONS_FEED = Feed(
    "submissions",
    "submission_responses",
    f"struct<filings: struct<recent: struct<{_RECENT_FILINGS_SCHEMA}>>>",
    lambda document: _have_equal_lengths(_filing_arrays(document)),
)
CHART_FEED = Feed(
    "chart",
    "chart_responses",
    f"struct<chart: struct<result: array<{_CHART_SCHEMA}>>>",
    lambda document: _have_equal_lengths(_chart_arrays(document)),
)
FEEDS = (FACTS_FEED, SUBMISSIONS_FEED, CHART_FEED)


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add `feed` and a rejection `reason`: 'empty', 'malformed', 'incomplete', or null if valid.

    The HTTP status is ignored because a 200 response can still be truncated. Only invalid rows
    keep their payload, so the result is small enough to store and join.
    """
    payload = col("payload")
    parsed = evaluate_once(
        responses, document=parse_json(payload, feed.outline or feed.schema)
    )
    reason = (
        when(feed.is_complete(col("document")), lit(None))
        .when(is_blank_json(payload), "empty")
        .when(is_well_formed_json(payload), "incomplete")
        .otherwise("malformed")
    )
    validated = parsed.withColumns({"feed": lit(feed.name), "reason": reason}).drop(
        "document"
    )
    return validated.withColumn("payload", when(col("reason").isNotNull(), payload))


def get_latest_valid_response_ids(
    validated: DataFrame, group_col: str = "ticker"
) -> DataFrame:
    """Return the latest valid `response_id` per `group_col` value, or null if there is none."""
    valid_id = when(col("reason").isNull(), col("response_id"))
    return validated.groupBy(group_col).agg(F.max(valid_id).alias("response_id"))


def _parse_documents(responses: DataFrame, feed: Feed) -> DataFrame:
    parsed = evaluate_once(responses, document=parse_json(col("payload"), feed.schema))
    return parsed.filter(feed.is_complete(col("document"))).drop("payload")


def fact_rows(responses: DataFrame, all_units: bool = False) -> DataFrame:
    """Explode each facts `payload` into one row per us-gaap entry, with its `position` in its unit.

    Only a concept's primary unit, the first in document order, is kept unless `all_units` is set.
    """
    passthrough_cols = responses.drop("payload").columns
    units = map_entries(col("concept.units"))
    return (
        _parse_documents(responses, FACTS_FEED)
        .select(
            *passthrough_cols,
            explode(_concepts(col("document"))).alias("fin_type", "concept"),
        )
        .select(
            *passthrough_cols,
            "fin_type",
            col("concept.label").alias("fact_label"),
            "concept.description",
            posexplode(units if all_units else F.slice(units, 1, 1)).alias(
                "unit_no", "unit"
            ),
        )
        .withColumns({"unit_name": col("unit.key"), "first_unit": col("unit_no") == 0})
        .select("*", posexplode("unit.value").alias("position", "entry"))
        .select("*", "entry.*")
        .withColumnsRenamed(
            {"start": "start_date", "end": "end_date", "accn": "accession_number"}
        )
        .drop("unit_no", "unit", "entry")
    )


def filing_rows(responses: DataFrame) -> DataFrame:
    """Explode each submissions `payload` into one row per filing, with its array `position`."""
    return _zip_and_explode(
        _parse_documents(responses, SUBMISSIONS_FEED), _filing_arrays(col("document"))
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Explode each chart `payload` into quote rows with `position`, `seconds` and the UTC date."""
    quotes = _zip_and_explode(
        _parse_documents(responses, CHART_FEED), _chart_arrays(col("document"))
    )
    return (
        quotes.filter(col("seconds").isNotNull())
        .withColumn("trade_date", utc_day(col("seconds")))
        .withColumn("year_month_day", to_date_key(col("trade_date")))
    )


def _zip_and_explode(documents: DataFrame, arrays: list[Column]) -> DataFrame:
    passthrough_cols = documents.drop("document").columns
    exploded = posexplode(arrays_zip(*arrays)).alias("position", "entry")
    return documents.select(*passthrough_cols, exploded).select(
        *passthrough_cols, "position", "entry.*"
    )
