SELECT
    dataset, file_name, ingest_datetime,
    count(*) AS row_count,
    count(rescued_data) AS rescued_rows,
    count(ragged_line) AS ragged_rows,
    count(*) FILTER (NOT has_key) AS keyless_rows
FROM landed_records
GROUP BY ALL
