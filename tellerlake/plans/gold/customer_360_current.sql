SELECT
    customer_id, full_name, customer_age, kyc_status,
    count(account_id) AS account_count,
    coalesce(sum(balance), 0) AS total_balance,
    count(*) FILTER (is_active = 1) AS active_account_count,
    coalesce(sum(transactions), 0)::BIGINT AS total_transactions,
    coalesce(sum(successes), 0)::BIGINT AS successful_transactions,
    coalesce(sum(transactions - successes), 0)::BIGINT AS failed_transactions,
    coalesce(sum(amount), 0) AS total_transaction_amount,
    max(last_used_at) AS last_transaction_date
FROM current_customers
LEFT JOIN account_totals USING (customer_id)
GROUP BY ALL
