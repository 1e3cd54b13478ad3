"""DuckDB SQL reference queries for the output of the merge jobs."""

from equilake.sources.derived_sql import (
    FACT_COLUMNS,
    FACT_KEY,
    FILING_COLUMNS,
    STORED_FACT,
    STORED_FILING,
    STORED_PRICE,
    filing_ranges,
    latest_updates,
)


def _upsert_sql(table: str, feed: str, key: str, columns: str) -> str:
    on_clause = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM u.{name}" for name in key.split(", ")
    )
    select_list = ", ".join(
        f"CASE WHEN u.update_id IS NULL THEN s.{name} ELSE u.{name} END AS {name}"
        for name in columns.split(", ")
    )
    updates = latest_updates(feed, key)
    return f"SELECT {select_list}, u.update_id FROM {table} s FULL JOIN ({updates}) u ON {on_clause}"


UPSERTED_FILINGS = _upsert_sql(
    "company_filings", "filing_updates", "accession_number", FILING_COLUMNS
)
UPSERTED_FACTS = _upsert_sql("company_facts", "fact_updates", FACT_KEY, FACT_COLUMNS)
UPSERTED_PRICES = _upsert_sql(
    "stock_prices",
    "price_updates",
    "ticker, year_month_day",
    "ticker, year_month_day, adj_close",
)

MERGE_FILINGS = f"SELECT {STORED_FILING} FROM ({UPSERTED_FILINGS})"

MERGE_COMPANY_FACTS = f"SELECT {STORED_FACT} FROM ({UPSERTED_FACTS})"

REFRESH_PRICES_AND_MEANS = f"SELECT {STORED_PRICE} FROM ({UPSERTED_PRICES})"

MERGE_STOCK_PRICES = f"""
WITH s AS (SELECT {STORED_PRICE} FROM stock_prices),
u AS (
    SELECT {STORED_PRICE}, true AS sent
    FROM ({latest_updates("price_updates", "ticker, year_month_day")})
)
SELECT ticker, year_month_day, if(sent, u.adj_close, s.adj_close) AS adj_close,
       if(sent, u.quarter_mean_adj_close, s.quarter_mean_adj_close) AS quarter_mean_adj_close,
       s.month_mean_adj_close
FROM s FULL JOIN u USING (ticker, year_month_day)
"""

UPDATE_WAREHOUSE = f"""
WITH facts AS ({MERGE_COMPANY_FACTS}), filings AS ({MERGE_FILINGS}), prices AS ({UPSERTED_PRICES}),
joined AS (
    SELECT ticker FROM facts JOIN prices USING (ticker, year_month_day)
    JOIN filings USING (ticker, accession_number)
),
t AS (SELECT ticker FROM facts UNION SELECT ticker FROM filings UNION SELECT ticker FROM prices)
SELECT t.ticker,
       (SELECT count(*) FROM facts WHERE ticker = t.ticker) AS fact_rows,
       (SELECT count(*) FROM filings WHERE ticker = t.ticker) AS filing_rows,
       (SELECT count(*) FROM prices WHERE ticker = t.ticker) AS price_rows,
       (SELECT avg(adj_close) FROM prices WHERE ticker = t.ticker AND isfinite(adj_close))
           AS mean_adj_close,
       CAST(first_day AS VARCHAR) AS min_time, CAST(last_day AS VARCHAR) AS max_time,
       (SELECT count(*) FROM joined WHERE ticker = t.ticker) AS joined_rows
FROM t LEFT JOIN ({filing_ranges("filings")}) USING (ticker)
"""
