-- One row per record of the four feeds, with its fields by name.
SELECT
    dataset, file_name, ordinal, ingest_datetime, ragged_line,
    map(list(column_name), list(field_text)) AS texts,
    map(list(column_name), list(whole_number)) AS numbers,
    '{' || string_agg(to_json(column_name) || ':' || to_json(field_text), ',' ORDER BY column_name)
        FILTER (rescue_reason IS NOT NULL) || '}' AS rescued_data,
    bool_or(column_name = expected[1] AND field_text IS NOT NULL AND rescue_reason IS NULL) AS has_key
FROM landed_fields
WHERE expected IS NOT NULL
GROUP BY ALL
