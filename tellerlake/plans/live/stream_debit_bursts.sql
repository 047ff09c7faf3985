WITH debits AS (
    SELECT
        *,
        txn_timestamp > lag(txn_timestamp) OVER (PARTITION BY account_id ORDER BY txn_timestamp) + INTERVAL 300 SECOND
            AS follows_a_gap
    FROM clean_transactions
    WHERE transaction_direction = 'OUTBOUND' AND txn_timestamp IS NOT NULL
)
SELECT
    account_id,
    min(txn_timestamp) AS burst_start,
    max(txn_timestamp) AS burst_end,
    count(*) AS debit_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    sum(amount) AS total_amount
FROM (
    SELECT *, count(*) FILTER (follows_a_gap) OVER (PARTITION BY account_id ORDER BY txn_timestamp) AS session_no
    FROM debits
)
GROUP BY account_id, session_no
HAVING count(*) >= 5
