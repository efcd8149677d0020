-- For documents whose ids are unique and not null.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER in_order AS last_line,
        [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS passage
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS gone
    FROM later
), cleaned AS (
    SELECT doc_id, count(gone) AS n_gone,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_gone, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
