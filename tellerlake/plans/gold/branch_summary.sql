SELECT
    branch_code, branch_name, city, region,
    count(DISTINCT account_id) AS account_count,
    count(*) FILTER (is_active = 1) AS active_account_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(balance) AS total_balance,
    coalesce(sum(amount), 0) AS total_transaction_amount,
    coalesce(sum(transactions), 0)::BIGINT AS transaction_count
FROM clean_branches
LEFT JOIN account_totals USING (branch_code)
GROUP BY ALL
