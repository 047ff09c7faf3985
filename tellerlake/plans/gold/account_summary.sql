-- Means are worked out in whole numbers, because DuckDB's own would be doubles.
SELECT
    account_type, account_category, balance_segment, region,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT customer_id) AS customer_count,
    try_cast(sum(balance) AS DECIMAL(18, 2)) AS total_balance,
    ((((sum(balance) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) + 5000) // 10000)::BIGINT * 0.01
        AS average_balance,
    sum(is_active)::BIGINT AS active_account_count,
    ((200 * abs(sum(account_age_years)) + count(account_age_years)) // (2 * count(account_age_years)))::BIGINT
        * sign(sum(account_age_years)) * 0.01 AS average_account_age
FROM clean_accounts
LEFT JOIN clean_branches USING (branch_code)
GROUP BY ALL
