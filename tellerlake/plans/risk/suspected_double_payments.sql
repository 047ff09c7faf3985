SELECT
    txn_id,
    lag(txn_id) OVER w AS previous_txn_id,
    account_id, amount, channel, txn_timestamp,
    (epoch_us(txn_timestamp) - epoch_us(lag(txn_timestamp) OVER w)) / 1e6 AS gap_seconds
FROM postings
WHERE transaction_direction = 'OUTBOUND'
WINDOW w AS (PARTITION BY account_id, amount, channel ORDER BY txn_timestamp, txn_id)
QUALIFY gap_seconds <= 300
