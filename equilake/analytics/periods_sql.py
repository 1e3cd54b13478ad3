"""DuckDB common table expressions for validated facts and their latest values."""

from equilake.sources.derived_sql import real_date

PERIOD = "ticker, fin_type, start_date, end_date"
LATEST_FIRST = "filed DESC, accession_number DESC, val DESC"
SPANS_YEAR = "end_date - start_date BETWEEN 350 AND 380"


def valid_facts(table: str) -> str:
    return f"""
SELECT * REPLACE (
    {real_date("start_date")} AS start_date,
    {real_date("end_date")} AS end_date,
    {real_date("filed")} AS filed
)
FROM {table}
WHERE isfinite(val) AND {real_date("end_date")} IS NOT NULL AND {real_date("filed")} IS NOT NULL
  AND (start_date IS NULL OR {real_date("start_date")} IS NOT NULL)"""


FACTS = f"""
dated AS ({valid_facts("company_facts")}),
periods AS (
    FROM dated QUALIFY row_number() OVER (PARTITION BY {PERIOD} ORDER BY {LATEST_FIRST}) = 1
),
items AS (
    FROM dated
    WHERE fin_type IN ('Revenues', 'NetIncome', 'EarningsPerShare', 'OperatingCashFlow')
          AND {SPANS_YEAR}
       OR fin_type IN ('Assets', 'Liabilities', 'Equity', 'SharesOutstanding')
          AND start_date IS NULL
),
wide AS (
    SELECT ticker, end_date,
           max(val) FILTER (fin_type = 'Revenues') AS revenues,
           max(val) FILTER (fin_type = 'NetIncome') AS net_income,
           max(val) FILTER (fin_type = 'EarningsPerShare') AS earnings_per_share,
           max(val) FILTER (fin_type = 'OperatingCashFlow') AS operating_cash_flow,
           max(val) FILTER (fin_type = 'Assets') AS assets,
           max(val) FILTER (fin_type = 'Liabilities') AS liabilities,
           max(val) FILTER (fin_type = 'Equity') AS equity,
           max(val) FILTER (fin_type = 'SharesOutstanding') AS shares_outstanding
    FROM (
        FROM items QUALIFY row_number() OVER (
            PARTITION BY ticker, fin_type, end_date ORDER BY {LATEST_FIRST}
        ) = 1
    )
    GROUP BY ALL
)"""
