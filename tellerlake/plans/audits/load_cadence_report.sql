WITH delivered AS (
    SELECT 'transactions' AS dataset, ingest_datetime, file_name FROM raw_transactions
    UNION ALL SELECT 'accounts', ingest_datetime, file_name FROM raw_accounts
    UNION ALL SELECT 'customers', ingest_datetime, file_name FROM raw_customers
    UNION ALL SELECT 'branches', ingest_datetime, file_name FROM raw_branches
), loads AS (
    SELECT dataset, ingest_datetime, count(DISTINCT file_name) AS file_count, count(*) AS row_count,
        epoch_us(ingest_datetime)
            - lag(epoch_us(ingest_datetime)) OVER (PARTITION BY dataset ORDER BY ingest_datetime) AS waited
    FROM delivered
    GROUP BY dataset, ingest_datetime
), compared AS (
    SELECT *, avg(row_count) OVER recent AS usual_rows, avg(waited) OVER recent AS usual_wait
    FROM loads
    WINDOW recent AS (PARTITION BY dataset ORDER BY ingest_datetime ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT dataset, ingest_datetime, file_count, row_count, usual_rows,
    waited / 3600e6 AS wait_hours,
    usual_wait / 3600e6 AS usual_wait_hours,
    coalesce(row_count < usual_rows / 2, false) AS is_short,
    coalesce(waited > usual_wait * 1.5, false) AS is_delayed
FROM compared
