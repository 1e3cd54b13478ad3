"""DuckDB reference SQL for the streaming monitors' output after all input is processed."""

from equilake.analytics.closes_sql import CLOSES, valid_quotes
from equilake.analytics.periods_sql import FACTS, valid_facts
from equilake.sources.derived_sql import FILE_URL

STREAM_RESTATEMENT_ALERTS = f"""
WITH {FACTS}
SELECT DISTINCT update_id, ticker, fin_type, u.start_date, end_date, u.accession_number, u.val,
       s.accession_number AS stored_accession, s.val AS stored_val
FROM ({valid_facts("fact_updates")}) u JOIN periods s USING (ticker, fin_type, end_date)
WHERE u.start_date IS NOT DISTINCT FROM s.start_date AND u.filed >= s.filed AND u.val <> s.val
"""

STREAM_FACTS_WITH_FILINGS = f"""
SELECT DISTINCT a.update_id AS fact_update_id, b.update_id AS filing_update_id, ticker,
       accession_number, fin_type, end_date, val, {FILE_URL} AS file_url
FROM fact_updates a JOIN filing_updates b USING (ticker, accession_number)
WHERE a.fetched_at BETWEEN b.fetched_at - INTERVAL 48 HOUR AND b.fetched_at + INTERVAL 48 HOUR
"""

STREAM_FILING_LAG = r"""
SELECT CAST(fetched_at AS DATE) AS fetch_day, form, count(*) AS update_count,
       count(*) FILTER (delay > 86400) AS late_count, max(delay) AS max_lag_seconds
FROM (
    SELECT DISTINCT update_id, fetched_at, form,
           CASE WHEN acceptance_date_time >= '0001' AND regexp_full_match(
               acceptance_date_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'
           ) THEN CAST(
               floor(epoch(fetched_at)) - epoch(try_cast(acceptance_date_time[:19] AS TIMESTAMP))
               AS BIGINT
           ) END AS delay
    FROM filing_updates
)
GROUP BY ALL
"""

STREAM_PRICE_MOVE_ALERTS = f"""
WITH {CLOSES},
streamed AS (
    SELECT ticker, trade_date, arg_max(adj_close, update_id) AS update_price
    FROM ({valid_quotes("price_updates")}) GROUP BY ALL
),
final AS (
    SELECT ticker, trade_date, update_price, coalesce(update_price, close_price) AS close_price
    FROM closes FULL JOIN streamed USING (ticker, trade_date)
)
SELECT ticker, trade_date, close_price, lag(trade_date) OVER days AS previous_date,
       lag(close_price) OVER days AS previous_close, close_price / previous_close - 1 AS price_move
FROM final WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY update_price > 1.1 * previous_close OR update_price < 0.9 * previous_close
"""
