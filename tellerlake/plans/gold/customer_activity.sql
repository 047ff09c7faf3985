SELECT
    customer_id,
    sum(transactions)::BIGINT AS total_transactions,
    sum(successes)::BIGINT AS successful_transactions,
    sum(transactions - successes)::BIGINT AS failed_transactions,
    sum(amount) AS total_transaction_amount,
    max(last_used_at) AS last_transaction_date
FROM account_totals
WHERE transactions > 0
GROUP BY ALL
