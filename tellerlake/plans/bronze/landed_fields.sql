-- One row per record and header name, with the field's text, the types that it fits, and why it is rescued.
WITH named AS (
    SELECT
        dataset, file_name, ordinal, ingest_datetime, expected,
        if(len(fields) != len(names), line_text, NULL) AS ragged_line,
        unnest(range(1, len(names) + 1)) AS column_position,
        unnest(names) AS column_name,
        unnest(fields[:len(names)]) AS field_text
    FROM landed_lines
    JOIN landed_headers USING (dataset, file_name)
    WHERE ordinal > 1
)
SELECT
    *,
    if(regexp_full_match(field_text, ' *[+-]?\d+ *'), try_cast(field_text AS BIGINT), NULL) AS whole_number,
    CASE
        WHEN whole_number BETWEEN -2147483648 AND 2147483647 THEN ['int', 'bigint', 'double', 'string']
        WHEN whole_number IS NOT NULL THEN ['bigint', 'double', 'string']
        WHEN regexp_full_match(field_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN ['double', 'string']
        WHEN lower(trim(field_text, ' ')) IN ('true', 'false') THEN ['boolean', 'string']
        WHEN field_text IS NULL THEN NULL
        WHEN try_cast(left(trim(field_text), 10) AS DATE) IS NULL THEN ['string']
        WHEN regexp_full_match(field_text, ' *\d{4}-\d\d-\d\d *') THEN ['date', 'timestamp', 'string']
        WHEN regexp_full_match(
                field_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
            THEN ['timestamp', 'string']
        ELSE ['string']
    END AS fitting_types,
    CASE
        WHEN field_text IS NULL THEN NULL
        WHEN NOT list_contains(expected, column_name) THEN 'unknown_column'
        WHEN expected IS NOT NULL AND suffix(column_name, '_id') AND whole_number IS NULL THEN 'type_mismatch'
    END AS rescue_reason
FROM named
