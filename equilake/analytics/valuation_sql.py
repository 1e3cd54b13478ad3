"""DuckDB reference queries for the valuation jobs."""

from equilake.analytics.closes_sql import CLOSES, pearson
from equilake.analytics.periods_sql import FACTS, LATEST_FIRST
from equilake.sources.derived_sql import FACT_DAY


def _latest_value_sql(concept: str) -> str:
    return f"first(val ORDER BY end_date DESC, {LATEST_FIRST}) FILTER (fin_type = '{concept}')"


FACTS_WITH_ASOF_PRICE = f"""
WITH {CLOSES},
facts AS (
    SELECT ticker, fin_type, accession_number, val, {FACT_DAY} AS fact_day FROM company_facts
),
nearest AS (
    SELECT ticker, fact_day, max(trade_date) AS price_day,
           arg_max(close_price, trade_date) AS close_price
    FROM (SELECT DISTINCT ticker, fact_day FROM facts) JOIN closes USING (ticker)
    WHERE fact_day - trade_date BETWEEN 0 AND 7 GROUP BY ALL
)
FROM facts LEFT JOIN nearest USING (ticker, fact_day)
"""

POINT_IN_TIME_FUNDAMENTALS = f"""
WITH {FACTS}, {CLOSES}
SELECT m.ticker, last_day AS as_of_day, last_close AS close_price,
       {_latest_value_sql("Revenues")} AS revenues, {_latest_value_sql("NetIncome")} AS net_income,
       {_latest_value_sql("Equity")} AS equity, {_latest_value_sql("SharesOutstanding")} AS shares_outstanding,
       last_close * shares_outstanding AS market_value
FROM month_ends m LEFT JOIN items ON items.ticker = m.ticker AND filed < last_day
GROUP BY m.ticker, last_day, last_close
"""

PRICE_EARNINGS_RATIOS = f"""
WITH {FACTS}, {CLOSES},
ratios AS (
    SELECT ticker, end_date, earnings_per_share, quarter_mean_close,
           CASE WHEN earnings_per_share > 0 THEN quarter_mean_close / earnings_per_share END
               AS price_earnings,
           sector
    FROM wide JOIN quarter_means USING (ticker) LEFT JOIN constituents ON symbol = ticker
    WHERE earnings_per_share IS NOT NULL AND quarter_start = date_trunc('quarter', end_date)
)
SELECT *, CASE WHEN sector IS NOT NULL
               THEN median(price_earnings) OVER (PARTITION BY sector, year(end_date))
          END AS sector_median
FROM ratios
"""

CONCEPT_PRICE_CORRELATIONS = f"""
WITH {FACTS}, {CLOSES},
quarterly AS (
    SELECT *, date_trunc('quarter', end_date) AS quarter_start FROM dated
    WHERE start_date IS NULL OR end_date - start_date BETWEEN 80 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fin_type, quarter_start ORDER BY end_date DESC, {LATEST_FIRST}
    ) = 1
)
SELECT ticker, fin_type, count(*) AS quarter_count,
       {pearson("val", "quarter_mean_close")} AS correlation
FROM quarterly JOIN quarter_means USING (ticker, quarter_start)
GROUP BY ticker, fin_type HAVING quarter_count >= 6
"""

EARNINGS_YIELD_BACKTEST = f"""
WITH {FACTS}, {CLOSES},
entrants AS (
    SELECT ticker, b.month_start, b.last_close / a.last_close - 1 AS month_return,
           {_latest_value_sql("EarningsPerShare")} / a.last_close AS earnings_yield
    FROM month_ends b JOIN month_ends a USING (ticker) JOIN items USING (ticker)
    WHERE a.month_start + INTERVAL 1 MONTH = b.month_start AND filed < b.month_start
      AND fin_type = 'EarningsPerShare'
    GROUP BY ticker, b.month_start, a.last_close, b.last_close
),
sorted AS (
    SELECT *, 5 * (row_number() OVER (peers ORDER BY earnings_yield, ticker) - 1)
              // count(*) OVER peers + 1 AS fifth
    FROM entrants WINDOW peers AS (PARTITION BY month_start)
)
SELECT month_start, CAST(fifth AS INTEGER) AS quintile, count(*) AS ticker_count,
       avg(month_return) AS mean_return
FROM sorted GROUP BY ALL
"""
