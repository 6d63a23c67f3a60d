"""Equivalent DuckDB queries for the corpus jobs that can be expressed in plain SQL."""

BOILERPLATE_REMOVAL_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, string_split(text, chr(10)) AS lines FROM documents
),
raw AS (SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM docs),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM raw),
shared AS (
    SELECT bare FROM (SELECT DISTINCT bare, source FROM lines WHERE bare != '') GROUP BY bare HAVING count(*) >= 5
),
cleaned AS (
    SELECT row_no, count(*) AS n_lines, count(shared.bare) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE shared.bare IS NULL), '') AS text
    FROM lines LEFT JOIN shared ON lines.bare = shared.bare GROUP BY row_no
)
SELECT doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars,
       coalesce(n_lines, 0)::INTEGER AS n_lines, coalesce(n_removed, 0)::INTEGER AS n_removed
FROM docs LEFT JOIN cleaned USING (row_no)
"""
