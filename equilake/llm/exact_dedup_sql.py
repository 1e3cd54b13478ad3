"""DuckDB reference query for exact deduplication."""

import string

LOWER_CASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {LOWER_CASE_TEXT} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""
