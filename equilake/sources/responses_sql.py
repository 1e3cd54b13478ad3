"""DuckDB common table expressions that validate and flatten the landed responses."""

# Maps the arrays of a submissions document to their output column names and SQL types.
_FILING_ARRAYS = {
    "accessionNumber": ("accession_number", "VARCHAR"),
    "filingDate": ("filing_date", "VARCHAR"),
    "reportDate": ("report_date", "VARCHAR"),
    "acceptanceDateTime": ("acceptance_date_time", "VARCHAR"),
    "act": ("act", "VARCHAR"),
    "form": ("form", "VARCHAR"),
    "fileNumber": ("file_number", "VARCHAR"),
    "filmNumber": ("film_number", "VARCHAR"),
    "items": ("item_codes", "VARCHAR"),
    "size": ("size_bytes", "BIGINT"),
    "isXBRL": ("is_xbrl", "INTEGER"),
    "isInlineXBRL": ("is_inline_xbrl", "INTEGER"),
    "primaryDocument": ("primary_document", "VARCHAR"),
    "primaryDocDescription": ("primary_doc_description", "VARCHAR"),
}
_ARRAY_COLUMNS = ", ".join(
    f"CAST(document -> '$.filings.recent.{array}' AS {sql_type}[]) AS {column}"
    for array, (column, sql_type) in _FILING_ARRAYS.items()
)
_SAME_LENGTH = " AND ".join(f"len({c}) = len(form)" for c, _ in _FILING_ARRAYS.values())
_UNNESTED_COLUMNS = ", ".join(f"unnest({c}) AS {c}" for c, _ in _FILING_ARRAYS.values())
_DOCUMENT = "try_cast(payload AS JSON) AS document"
_IS_NEWEST = "response_id = max(response_id) OVER (PARTITION BY ticker) AS is_newest"

LANDED_FACTS = f"""
facts_screened AS (
    SELECT *, coalesce(json_type(document, '$.facts."us-gaap"') = 'OBJECT', false) AS usable
    FROM (SELECT *, {_DOCUMENT} FROM facts_responses)
),
landed_concepts AS (
    SELECT response_id, ticker, is_newest,
           unnest(json_keys(document, '$.facts."us-gaap"')) AS fin_type,
           unnest(json_extract(document, '$.facts."us-gaap".*')) AS concept
    FROM (SELECT *, {_IS_NEWEST} FROM facts_screened WHERE usable)
),
landed_units AS (
    SELECT response_id, ticker, is_newest, fin_type,
           concept ->> 'label' AS fact_label, concept ->> 'description' AS description,
           json_keys(concept, '$.units')[1] AS first_name,
           unnest(json_keys(concept, '$.units')) AS unit_name,
           unnest(json_extract(concept, '$.units.*')) AS entries
    FROM landed_concepts
),
landed_entries AS (
    SELECT response_id, ticker, is_newest, fin_type, fact_label, description, unit_name,
           unit_name = first_name AS first_unit,
           entry ->> 'start' AS start_date, entry ->> 'end' AS end_date,
           CAST(entry ->> 'val' AS DOUBLE) AS val, entry ->> 'accn' AS accession_number,
           CAST(entry ->> 'fy' AS INTEGER) AS fy, entry ->> 'fp' AS fp, entry ->> 'form' AS form,
           entry ->> 'filed' AS filed, entry ->> 'frame' AS frame, place
    FROM (
        SELECT * EXCLUDE (entries), unnest(json_extract(entries, '$[*]')) AS entry,
               generate_subscripts(json_extract(entries, '$[*]'), 1) AS place
        FROM landed_units
    )
),
new_facts AS (SELECT * FROM landed_entries WHERE is_newest AND first_unit)"""

LANDED_FILINGS = f"""
submissions_screened AS (
    SELECT *, coalesce({_SAME_LENGTH}, false) AS usable
    FROM (SELECT *, {_ARRAY_COLUMNS} FROM (SELECT *, {_DOCUMENT} FROM submission_responses))
),
landed_filings AS (
    SELECT response_id, ticker, cik, is_newest, {_UNNESTED_COLUMNS}, generate_subscripts(form, 1) AS place
    FROM (SELECT *, {_IS_NEWEST} FROM submissions_screened WHERE usable)
),
new_filings AS (SELECT * FROM landed_filings WHERE is_newest)"""

LANDED_QUOTES = f"""
chart_screened AS (
    SELECT *, CAST(document -> '$.chart.result[0].timestamp' AS BIGINT[]) AS times,
           CAST(document -> '$.chart.result[0].indicators.adjclose[0].adjclose' AS DOUBLE[])
               AS quotes,
           coalesce(len(times) = len(quotes), false) AS usable
    FROM (SELECT *, {_DOCUMENT} FROM chart_responses)
),
landed_quotes AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(moment / 86400) AS INTEGER) AS quote_day,
           strftime(quote_day, '%Y%m%d') AS year_month_day
    FROM (
        SELECT response_id, ticker, is_newest, unnest(times) AS moment,
               unnest(quotes) AS adj_close, generate_subscripts(times, 1) AS place
        FROM (SELECT *, {_IS_NEWEST} FROM chart_screened WHERE usable)
    )
    WHERE moment IS NOT NULL
),
new_quotes AS (SELECT * FROM landed_quotes WHERE is_newest)"""
