"""DuckDB SQL fragments for dates and derived columns, shared by the reference queries.

Each `<name>_sql` module defines the expected output of the jobs in `<name>` as plain SQL over
views of the input tables. The tests compare the two; no job runs these queries.
"""


def real_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def padded_cik(expr: str) -> str:
    text = f"CAST({expr} AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,10}}') THEN lpad({text}, 10, '0') END"


def period_mean(period: str) -> str:
    return (
        f"avg(CASE WHEN isfinite(adj_close) AND {PRICE_DAY} IS NOT NULL THEN adj_close END)"
        f" OVER (PARTITION BY ticker, date_trunc('{period}', {PRICE_DAY}))"
    )


def filing_ranges(filings: str) -> str:
    return (
        f"SELECT ticker, min({FILING_DAY}) AS first_day, max({FILING_DAY}) AS last_day"
        f" FROM {filings} GROUP BY ticker"
    )


def latest_updates(feed: str, key: str) -> str:
    return (
        f"SELECT * FROM {feed}"
        f" QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY update_id DESC) = 1"
    )


PRICE_DAY = (
    "CASE WHEN regexp_full_match(year_month_day, '[0-9]{8}') AND year_month_day >= '0001'"
    " THEN CAST(try_strptime(year_month_day, '%Y%m%d') AS DATE) END"
)
FACT_DAY = f"coalesce({real_date('end_date')}, {real_date('start_date')})"
FILING_DAY = f"coalesce({real_date('report_date')}, {real_date('filing_date')})"

_PERIOD_DAYS = f"({real_date('end_date')} - {real_date('start_date')})"
MONTH_WINDOW = f"CAST(CASE WHEN {_PERIOD_DAYS} < 0 THEN 0 ELSE {_PERIOD_DAYS} // 30 END AS INTEGER)"
FILE_URL = (
    "'https://www.sec.gov/Archives/edgar/data/'"
    " || repeat('0', greatest(0, 10 - length(CAST(cik AS VARCHAR)))) || CAST(cik AS VARCHAR)"
    " || '/' || replace(accession_number, '-', '') || '/' || primary_document"
)

FACT_KEY = "ticker, accession_number, fin_type, start_date, end_date"
FACT_COLUMNS = (
    "ticker, fin_type, fact_label, description, start_date, end_date, val, accession_number,"
    " fp, form, filed"
)
FILING_DETAILS = (
    "filing_date, report_date, acceptance_date_time, act, form, file_number, film_number,"
    " item_codes, size_bytes, is_xbrl, is_inline_xbrl, primary_document, primary_doc_description"
)
FILING_COLUMNS = f"accession_number, ticker, cik, {FILING_DETAILS}"

STORED_FACT = (
    f"{FACT_COLUMNS}, {MONTH_WINDOW} AS month_window,"
    f" strftime({FACT_DAY}, '%Y%m%d') AS year_month_day"
)
STORED_FILING = (
    f"accession_number, ticker, {FILING_DETAILS}, {FILE_URL} AS file_url,"
    f" strftime({FILING_DAY}, '%Y%m%d') AS year_month_day"
)
STORED_PRICE = (
    f"ticker, year_month_day, adj_close, {period_mean('quarter')} AS quarter_mean_adj_close,"
    f" {period_mean('month')} AS month_mean_adj_close"
)
