"""DuckDB reference query for the Jaccard join."""

from equilake.llm.exact_dedup_sql import LOWER_CASE_TEXT
from equilake.llm.substring_dedup_sql import WORD_PATTERN

JACCARD_JOIN = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({LOWER_CASE_TEXT}, '{WORD_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles
          FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
           FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL),
links AS (SELECT shared.doc_id, other_id
          FROM shared JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other_id
          WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
