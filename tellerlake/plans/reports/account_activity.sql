SELECT
    account_id, customer_id, status, balance,
    transactions AS transaction_count,
    amount AS total_transaction_amount,
    last_success_at,
    (DATE '2025-06-30' - coalesce(last_success_at::DATE, opened_date))::INT AS idle_days,
    coalesce(status = 'ACTIVE' AND idle_days > 180, false) AS is_dormancy_candidate
FROM account_totals
LEFT JOIN (
    SELECT account_id::VARCHAR AS account_id, max(txn_timestamp) AS last_success_at
    FROM postings
    WHERE txn_timestamp < '2025-07-01'
    GROUP BY ALL
) USING (account_id)
