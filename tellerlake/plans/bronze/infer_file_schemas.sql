SELECT
    dataset, file_name, column_position::INT AS column_position, column_name,
    CASE
        WHEN bool_and('int' IN fitting_types) THEN 'int'
        WHEN bool_and('bigint' IN fitting_types) THEN 'bigint'
        WHEN bool_and('double' IN fitting_types) THEN 'double'
        WHEN bool_and('date' IN fitting_types) THEN 'date'
        WHEN bool_and('timestamp' IN fitting_types) THEN 'timestamp'
        WHEN bool_and('boolean' IN fitting_types) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(field_text) AS value_count
FROM (
    SELECT dataset, file_name, unnest(range(1, len(names) + 1)) AS column_position, unnest(names) AS column_name
    FROM landed_headers
)
LEFT JOIN landed_fields USING (dataset, file_name, column_position, column_name)
GROUP BY ALL
