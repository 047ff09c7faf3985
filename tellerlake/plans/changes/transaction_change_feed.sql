SELECT
    txn_id, account_id, amount, txn_timestamp, txn_type, channel, status,
    'insert' AS change_type,
    commit_version,
    ingest_datetime AS commit_time,
    if(ingest_datetime < '2025-01-01', 1, 2) AS read_no
FROM clean_transactions
JOIN (
    SELECT DISTINCT ingest_datetime, dense_rank() OVER (ORDER BY ingest_datetime) AS commit_version
    FROM raw_transactions
) USING (ingest_datetime)
