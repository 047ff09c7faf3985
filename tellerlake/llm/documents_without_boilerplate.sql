WITH lines AS (
    SELECT doc_id, source, line_no, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
    )
),
widespread AS (
    SELECT bare FROM (SELECT DISTINCT bare, source FROM lines WHERE bare != '') GROUP BY bare HAVING count(*) >= 5
),
judged AS (
    SELECT doc_id, line_no, line, bare IN (SELECT bare FROM widespread) AS removed FROM lines
)
SELECT
    doc_id,
    source,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), left(any_value(text), 0)) AS text,
    count(line) AS n_lines,
    count(line) FILTER (removed) AS n_removed_lines
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
