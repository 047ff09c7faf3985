SELECT DISTINCT
    account_id,
    txn_timestamp::DATE AS txn_date,
    sum(amount) OVER (PARTITION BY account_id, txn_date) AS day_outflow,
    sum(amount) OVER w AS outflow_30d,
    count(*) OVER w AS debit_count_30d,
    max(amount) OVER w AS largest_debit_30d
FROM postings
WHERE transaction_direction = 'OUTBOUND'
WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp::DATE RANGE INTERVAL 29 DAY PRECEDING)
