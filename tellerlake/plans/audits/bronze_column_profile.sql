WITH cells AS (
    SELECT 'transactions' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name, ingest_datetime))::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name, ingest_datetime))::VARCHAR FROM raw_accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name, ingest_datetime))::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'branches', *
    FROM (SELECT COLUMNS(* EXCLUDE (file_name, ingest_datetime))::VARCHAR FROM raw_branches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY dataset, column_name, cell) AS frequency FROM cells
), declared AS (
    SELECT 'transactions' AS dataset, column_name FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE raw_accounts)
    UNION ALL SELECT 'customers', column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'branches', column_name FROM (DESCRIBE raw_branches)
)
SELECT
    dataset,
    column_name,
    count(frequency) AS row_count,
    count(frequency) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM declared
LEFT JOIN counted USING (dataset, column_name)
WHERE column_name NOT IN ('file_name', 'ingest_datetime')
GROUP BY ALL
