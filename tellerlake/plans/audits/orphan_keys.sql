WITH orphans (relation, missing_key, money) AS (
    SELECT 'transaction_account', t.account_id::VARCHAR, amount
    FROM clean_transactions AS t ANTI JOIN clean_accounts AS a ON a.account_id = t.account_id::VARCHAR
    UNION ALL
    SELECT 'account_customer', customer_id, balance FROM clean_accounts ANTI JOIN current_customers USING (customer_id)
    UNION ALL
    SELECT 'account_branch', branch_code, balance FROM clean_accounts ANTI JOIN current_branches USING (branch_code)
    UNION ALL
    SELECT 'customer_branch', branch_code, NULL FROM current_customers ANTI JOIN current_branches USING (branch_code)
)
SELECT relation, missing_key, count(*) AS row_count, sum(money) AS value_affected
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
