SELECT
    texts['branch_code'] AS branch_code,
    texts['branch_name'] AS branch_name,
    texts['city'] AS city,
    texts['state'] AS state,
    texts['region'] AS region,
    rescued_data, ragged_line, file_name, ingest_datetime
FROM landed_records
WHERE dataset = 'branches'
