"""DuckDB reference query for the concept catalog."""

from equilake.sources.derived_sql import real_date


def _most_frequent_sql(col: str) -> str:
    return f"""
SELECT fin_type, {col} FROM company_facts WHERE {col} IS NOT NULL GROUP BY fin_type, {col}
QUALIFY row_number() OVER (PARTITION BY fin_type ORDER BY count(DISTINCT ticker) DESC, {col}) = 1
"""


CONCEPT_CATALOG = f"""
WITH totals AS (
    SELECT fin_type, count(DISTINCT fact_label) AS label_variants,
           count(DISTINCT ticker) AS ticker_count, count(*) AS fact_rows,
           count(*) FILTER (start_date IS NULL) AS instant_rows,
           min({real_date("end_date")}) AS first_end, max({real_date("end_date")}) AS last_end
    FROM company_facts GROUP BY fin_type
)
SELECT fin_type, fact_label, description, totals.* EXCLUDE (fin_type)
FROM totals
LEFT JOIN ({_most_frequent_sql("fact_label")}) USING (fin_type)
LEFT JOIN ({_most_frequent_sql("description")}) USING (fin_type)
"""
