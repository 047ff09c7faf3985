SELECT account_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_transactions
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY estimated_rows >= 0.002 * total_rows
