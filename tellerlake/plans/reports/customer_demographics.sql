SELECT
    region,
    age_group,
    count(*) AS customer_count,
    count(*) FILTER (is_kyc_verified = 1) AS kyc_verified_count,
    count(*) FILTER (is_pan_valid = 1) AS pan_valid_count,
    count(*) FILTER (account_count > 0) AS account_holder_count,
    sum(total_balance) AS total_balance,
    sum(total_transactions)::BIGINT AS total_transactions
FROM current_customers
JOIN customer_360_current USING (customer_id)
LEFT JOIN current_branches USING (branch_code)
GROUP BY ALL
