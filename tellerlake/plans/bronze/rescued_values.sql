SELECT dataset, file_name, column_name, field_text AS raw_value, rescue_reason AS reason, count(*) AS occurrences
FROM landed_fields
WHERE rescue_reason IS NOT NULL
GROUP BY ALL
