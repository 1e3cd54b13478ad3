"""DuckDB reference query for substring deduplication."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
               FROM documents),
     placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM split),
     windows AS (SELECT doc_id, place, word, count(*) OVER ahead AS size,
                        string_agg(word, ' ') OVER ahead AS passage
                 FROM placed
                 WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                                  ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
     judged AS (SELECT doc_id, place, word,
                       size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
                FROM windows),
     covered AS (SELECT doc_id, place, word,
                        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place
                                               ROWS 34 PRECEDING) AS removed
                 FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
