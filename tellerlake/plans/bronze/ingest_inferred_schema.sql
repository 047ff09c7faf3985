WITH header_names AS (
    SELECT dataset, file_name, unnest(names) AS column_name FROM landed_headers WHERE expected IS NOT NULL
),
first_files AS (
    SELECT dataset, file_name
    FROM landing_lines
    GROUP BY dataset, file_name
    QUALIFY rank() OVER (PARTITION BY dataset ORDER BY max(arrived_at)) = 1
),
pinned AS (
    SELECT
        dataset,
        column_name,
        CASE
            WHEN column_name = 'phone_number' THEN 'string'
            WHEN bool_and('int' IN fitting_types) THEN 'int'
            WHEN bool_and('bigint' IN fitting_types) THEN 'bigint'
            WHEN bool_and('double' IN fitting_types) THEN 'double'
            WHEN bool_and('date' IN fitting_types) THEN 'date'
            WHEN bool_and('timestamp' IN fitting_types) THEN 'timestamp'
            WHEN bool_and('boolean' IN fitting_types) THEN 'boolean'
            ELSE 'string'
        END AS pinned_type
    FROM header_names
    JOIN first_files USING (dataset, file_name)
    LEFT JOIN landed_fields USING (dataset, file_name, column_name)
    GROUP BY dataset, column_name
),
sizes AS (
    SELECT dataset, count(*) FILTER (ordinal > 1) AS records FROM landed_lines GROUP BY dataset
)
SELECT
    dataset, column_name, pinned_type,
    count(*) FILTER (pinned_type IN fitting_types) AS loaded_count,
    count(field_text) - loaded_count AS rescued_count,
    records - count(field_text) AS null_count
FROM (SELECT DISTINCT dataset, column_name FROM header_names)
JOIN sizes USING (dataset)
LEFT JOIN pinned USING (dataset, column_name)
LEFT JOIN landed_fields USING (dataset, column_name)
GROUP BY dataset, column_name, pinned_type, records
