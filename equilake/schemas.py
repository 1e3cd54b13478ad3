"""Schema definitions for the input tables and the five warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


def columns(*base_schemas: StructType, **column_types: str) -> StructType:
    """Build a schema from `base_schemas`, adding one nullable field per keyword argument."""
    schema = StructType([field for base in base_schemas for field in base.fields])
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


@dataclass(frozen=True)
class TableSpec:
    """A stored table's name, schema, upsert key and partition column."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if self.partition_by not in (None, *self.schema.names):
            raise ValueError(
                f"The table {self.name} has no column {self.partition_by}."
            )

    @property
    def by_ticker(self) -> bool:
        return self.partition_by == "ticker"


FACT_FIELDS = columns(
    ticker="string",
    fin_type="string",
    fact_label="string",
    description="string",
    start_date="string",
    end_date="string",
    val="double",
    accession_number="string",
    fp="string",
    form="string",
    filed="string",
)
FILING_FIELDS = columns(
    accession_number="string",
    ticker="string",
    cik="long",
    filing_date="string",
    report_date="string",
    acceptance_date_time="string",
    act="string",
    form="string",
    file_number="string",
    film_number="string",
    item_codes="string",
    size_bytes="long",
    is_xbrl="integer",
    is_inline_xbrl="integer",
    primary_document="string",
    primary_doc_description="string",
)
PRICE_FIELDS = columns(ticker="string", year_month_day="string", adj_close="double")
PRICE_MEAN_FIELDS = columns(
    quarter_mean_adj_close="double", month_mean_adj_close="double"
)

_MEMBER_FIELDS = columns(
    symbol="string",
    security_name="string",
    sector="string",
    sub_industry="string",
    headquarters_location="string",
    date_added="string",
)
_RESPONSE_FIELDS = columns(
    response_id="long",
    ticker="string",
    fetched_at="timestamp_ntz",
    http_status="integer",
    payload="string",
)
_DELIVERY_FIELDS = columns(update_id="long", fetched_at="timestamp_ntz")

INPUT_SCHEMAS = {
    "facts_responses": columns(_RESPONSE_FIELDS, cik="long"),
    "submission_responses": columns(_RESPONSE_FIELDS, cik="long"),
    "chart_responses": _RESPONSE_FIELDS,
    "reference_files": columns(
        file_id="long", kind="string", fetched_at="timestamp_ntz", payload="string"
    ),
    "load_requests": columns(
        request_id="long", ticker="string", requested_at="timestamp_ntz"
    ),
    "constituents": columns(_MEMBER_FIELDS, cik="long", founded="string"),
    "company_facts": FACT_FIELDS,
    "company_filings": FILING_FIELDS,
    "stock_prices": PRICE_FIELDS,
    "fact_updates": columns(_DELIVERY_FIELDS, FACT_FIELDS),
    "filing_updates": columns(_DELIVERY_FIELDS, FILING_FIELDS),
    "price_updates": columns(_DELIVERY_FIELDS, PRICE_FIELDS),
}

# Each stored row records the ID of the last feed update that changed it (null if none did), so
# that older, late-arriving updates can be detected.
VERSION = "update_id"
# Price rows also record the ID of their source chart response.
VERSIONS = (VERSION, "response_id")

FACTS = TableSpec(
    "company_facts",
    columns(
        FACT_FIELDS, month_window="integer", year_month_day="string", update_id="long"
    ),
    key=("ticker", "accession_number", "fin_type", "start_date", "end_date"),
    partition_by="ticker",
)
FILINGS = TableSpec(
    "company_filings",
    columns(
        FILING_FIELDS, file_url="string", year_month_day="string", update_id="long"
    ),
    key=("accession_number",),
    partition_by="ticker",
)
PRICES = TableSpec(
    "stock_prices",
    columns(PRICE_FIELDS, PRICE_MEAN_FIELDS, update_id="long", response_id="long"),
    key=("ticker", "year_month_day"),
    partition_by="ticker",
)
CONSTITUENTS = TableSpec(
    "constituents", columns(_MEMBER_FIELDS, cik="string", founded="string")
)
TICKER_DIRECTORY = TableSpec(
    "ticker_directory",
    columns(
        columns(cik_str="long", ticker="string", title="string", cik_padded="string"),
        # The entry's source file and position. For duplicate tickers, the first entry is used.
        file_id="long",
        position="integer",
    ),
)

WAREHOUSE_TABLES = {
    spec.name: spec for spec in (FACTS, FILINGS, PRICES, CONSTITUENTS, TICKER_DIRECTORY)
}
