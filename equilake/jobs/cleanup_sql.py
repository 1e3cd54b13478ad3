"""DuckDB reference queries for the expected output of the maintenance jobs."""

from equilake.sources.derived_sql import FACT_KEY
from equilake.sources.responses_sql import LANDED_FACTS, LANDED_FILINGS, LANDED_QUOTES

_VALIDATED_RESPONSES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, response_id, ticker, http_status, payload, usable"
    f" FROM {feed}_screened"
    for feed in ("facts", "submissions", "chart")
)

REJECTED_RESPONSES = rf"""
WITH {LANDED_FACTS}, {LANDED_FILINGS}, {LANDED_QUOTES}
SELECT feed, response_id, ticker, http_status,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(payload) THEN 'incomplete'
            ELSE 'malformed' END AS reason,
       NOT bool_or(usable) OVER (PARTITION BY feed, ticker) AS needs_refetch
FROM ({_VALIDATED_RESPONSES}) QUALIFY NOT usable
"""


def _compaction_report_sql(table: str, key_cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, ticker, CAST(sum(copies) AS BIGINT) AS rows_before,
       CAST(sum(variants) AS BIGINT) AS rows_after,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM (
    SELECT ticker, count(*) AS copies, count(DISTINCT whole) AS variants
    FROM {table} whole GROUP BY {key_cols}
)
GROUP BY ticker"""


COMPACT_REPEATED_APPENDS = f"""
{_compaction_report_sql("company_facts", FACT_KEY)}
UNION ALL {_compaction_report_sql("company_filings", "ticker, accession_number")}
UNION ALL {_compaction_report_sql("stock_prices", "ticker, year_month_day")}
"""
