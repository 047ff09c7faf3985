WITH known_accounts AS (
    SELECT
        a.account_id, a.customer_id, a.balance, a.is_active,
        count(t.txn_id) AS transactions,
        count(*) FILTER (t.status = 'SUCCESS') AS successes,
        sum(t.amount) AS amount,
        max(t.txn_timestamp) AS last_used_at
    FROM year_end_accounts AS a
    LEFT JOIN (SELECT * FROM clean_transactions WHERE ingest_datetime < '2025-01-01') AS t
        ON t.account_id::VARCHAR = a.account_id
    GROUP BY ALL
)
SELECT
    customer_id, full_name, 2024 - year(date_of_birth) AS customer_age, kyc_status,
    count(account_id) AS account_count,
    coalesce(sum(balance), 0) AS total_balance,
    count(*) FILTER (is_active = 1) AS active_account_count,
    coalesce(sum(transactions), 0)::BIGINT AS total_transactions,
    coalesce(sum(successes), 0)::BIGINT AS successful_transactions,
    coalesce(sum(transactions - successes), 0)::BIGINT AS failed_transactions,
    coalesce(sum(amount), 0) AS total_transaction_amount,
    max(last_used_at) AS last_transaction_date
FROM clean_customers
LEFT JOIN known_accounts USING (customer_id)
WHERE valid_from < '2025-01-01' AND (is_current OR valid_to >= '2025-01-01')
GROUP BY ALL
