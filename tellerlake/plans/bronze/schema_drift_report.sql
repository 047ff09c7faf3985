SELECT
    dataset,
    file_name,
    coalesce(array_to_string(list_sort([name FOR name IN names IF name NOT IN expected]), ','), '') AS added_columns,
    coalesce(array_to_string(list_sort([name FOR name IN expected IF name NOT IN names]), ','), '') AS missing_columns,
    [name FOR name IN names IF name IN expected] != [name FOR name IN expected IF name IN names] AS is_reordered,
    added_columns != '' OR missing_columns != '' OR is_reordered AS has_drift,
    record_count
FROM landed_headers
JOIN (SELECT dataset, file_name, count(*) - 1 AS record_count FROM landed_lines GROUP BY ALL) USING (dataset, file_name)
WHERE expected IS NOT NULL
