-- The valid deliveries of each transaction, numbered in delivery order.
SELECT
    * EXCLUDE (delivered),
    row_number() OVER (
        PARTITION BY txn_id
        ORDER BY ingest_datetime, file_name, account_id, amount,
            txn_timestamp NULLS FIRST, txn_type NULLS FIRST, channel NULLS FIRST, status
    ) AS delivery_no
FROM typed_transactions
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')
