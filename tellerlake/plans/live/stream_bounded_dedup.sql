SELECT * EXCLUDE (delivery_no)
FROM valid_transactions
QUALIFY delivery_no = 1
    OR ingest_datetime > lag(ingest_datetime) OVER (PARTITION BY txn_id ORDER BY delivery_no) + INTERVAL 168 HOUR
