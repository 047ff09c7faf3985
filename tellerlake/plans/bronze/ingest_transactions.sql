SELECT
    numbers['txn_id'] AS txn_id,
    numbers['account_id'] AS account_id,
    texts['amount'] AS amount,
    texts['txn_timestamp'] AS txn_timestamp,
    texts['txn_type'] AS txn_type,
    texts['channel'] AS channel,
    texts['status'] AS status,
    rescued_data, ragged_line, file_name, ingest_datetime
FROM landed_records
WHERE dataset = 'transactions'
