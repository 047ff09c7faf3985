SELECT
    owners.branch_code,
    row_number() OVER (PARTITION BY owners.branch_code ORDER BY total_balance DESC, customer_id)::INT AS branch_rank,
    customer_id, full_name, account_count, total_balance,
    total_balance / nullif(sum(total_balance) OVER (PARTITION BY owners.branch_code), 0) AS branch_share
FROM (
    SELECT branch_code, customer_id, count(*) AS account_count, sum(balance) AS total_balance
    FROM clean_accounts SEMI JOIN clean_branches USING (branch_code)
    GROUP BY ALL
) AS owners
LEFT JOIN current_customers USING (customer_id)
QUALIFY branch_rank <= 10
