-- The non-blank lines of each file with their fields. A file's header has the ordinal 1.
SELECT
    dataset, file_name, line_text, ingest_datetime,
    row_number() OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS ordinal,
    [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (SELECT *, max(arrived_at) OVER (PARTITION BY dataset, file_name) AS ingest_datetime FROM landing_lines)
WHERE trim(line_text, ' ') != ''
