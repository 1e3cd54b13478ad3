"""DuckDB reference queries for the sector jobs."""

from equilake.analytics.closes_sql import CLOSES
from equilake.analytics.periods_sql import FACTS, LATEST_FIRST

_COMPANIES_CTE = f"""
yearly AS (
    SELECT ticker, CAST(year(end_date) AS INTEGER) AS fiscal_year, val AS revenues
    FROM items WHERE fin_type = 'Revenues'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fiscal_year ORDER BY end_date DESC, {LATEST_FIRST}
    ) = 1
),
companies AS (
    FROM yearly JOIN constituents ON symbol = ticker
    QUALIFY cik IS NULL OR ticker = min(ticker) OVER (PARTITION BY cik, fiscal_year)
)"""

SECTOR_REVENUE_ROLLUP = f"""
WITH {FACTS}, {_COMPANIES_CTE}
SELECT fiscal_year,
       CASE grouping(sector, sub_industry) WHEN 0 THEN 'sub_industry' WHEN 1 THEN 'sector'
            ELSE 'index' END AS rollup_level,
       sector, sub_industry, count(*) AS company_count, sum(revenues) AS total_revenues,
       median(revenues) AS median_revenues
FROM (
    SELECT fiscal_year, coalesce(sector, 'Unknown') AS sector,
           coalesce(sub_industry, 'Unknown') AS sub_industry, revenues
    FROM companies
)
GROUP BY fiscal_year, ROLLUP (sector, sub_industry)
"""

SECTOR_TOP_COMPANIES = f"""
WITH {FACTS}, {_COMPANIES_CTE}
SELECT sector, fiscal_year,
       CAST(row_number() OVER (peers ORDER BY revenues DESC, ticker) AS INTEGER) AS rank_no,
       ticker, security_name, revenues, revenues / sum(revenues) OVER peers AS sector_share
FROM companies WHERE sector IS NOT NULL AND revenues > 0
WINDOW peers AS (PARTITION BY sector, fiscal_year)
QUALIFY rank_no <= 10
"""

SECTOR_PRICE_INDEX = f"""
WITH {CLOSES}
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date)
           AS index_level
FROM (
    SELECT sector, trade_date, count(*) AS member_count, avg(daily_return) AS mean_return
    FROM plausible_returns JOIN constituents ON symbol = ticker
    WHERE sector IS NOT NULL GROUP BY ALL
)
"""
