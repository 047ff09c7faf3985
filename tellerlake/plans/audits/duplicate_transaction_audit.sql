SELECT
    txn_id,
    count(*) AS copy_count,
    count(DISTINCT ingest_datetime) AS load_count,
    count(DISTINCT (account_id, amount, txn_timestamp, txn_type, channel, status)) AS variant_count,
    arg_min(status, delivery_no) AS kept_status,
    arg_min(amount, delivery_no) AS kept_amount,
    arg_max(status, delivery_no) AS last_status,
    arg_max(amount, delivery_no) AS last_amount
FROM valid_transactions
GROUP BY txn_id
HAVING count(*) > 1
