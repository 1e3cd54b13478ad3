"""DuckDB common table expressions that parse the landed reference lists."""

from equilake.sources.derived_sql import padded_cik

# SQL has no HTML parser, so this assumes explicit closing tags, the standard column order and only
# the five basic HTML entities. Tests on hand-written pages cover the other cases.
LISTED_MEMBERS = rf"""
page_rows AS (
    SELECT file_id, unnest(html_rows) AS html, generate_subscripts(html_rows, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_extract(payload, '(?s)<table.*?</table>'), '(?s)<tr.*?</tr>'
        ) AS html_rows
        FROM reference_files WHERE kind = 'index_html'
    )
),
listed_members AS (
    SELECT file_id, place, cell[1] AS symbol, cell[2] AS security_name, cell[3] AS sector,
           cell[4] AS sub_industry, cell[5] AS headquarters_location, cell[6] AS date_added,
           {padded_cik("cell[7]")} AS cik, cell[8] AS founded
    FROM (
        SELECT file_id, place, [
            nullif(trim(regexp_replace(
                regexp_replace(markup, '<[^>]*>', '', 'g')
                    .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                    .replace('&#x27;', '''').replace('&amp;', '&'),
                '\s+', ' ', 'g'), ' '), '')
            FOR markup IN regexp_extract_all(html, '(?s)<td[^>]*>(.*?)</td>', 1)
        ] AS cell
        FROM page_rows WHERE place > 1
    )
)"""

JSON_DIRECTORY = """
json_directory AS (
    SELECT file_id, place, CAST(entry ->> 'cik_str' AS BIGINT) AS cik_str,
           entry ->> 'ticker' AS ticker, entry ->> 'title' AS title
    FROM (
        SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT file_id, json_extract(try_cast(payload AS JSON), '$.*') AS entries
            FROM reference_files WHERE kind = 'tickers_json'
        )
    )
)"""

CSV_DIRECTORY = r"""
csv_directory AS (
    SELECT file_id, place, CAST(field[1] AS BIGINT) AS cik_str, field[2] AS ticker,
           nullif(field[3], '') AS title
    FROM (
        SELECT file_id, place, [
            CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END
            FOR text IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
        ] AS field
        FROM (
            SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (
                SELECT file_id, regexp_extract_all(payload, '(?:"[^"]*"|[^"\r\n])+') AS lines
                FROM reference_files
                WHERE kind = 'tickers_csv'
                  AND regexp_matches(payload, '^cik_str,ticker,title\r?\n')
            )
        )
    )
    WHERE len(field) = 3 AND regexp_full_match(field[1], '[0-9]{1,10}')
)"""
