SELECT
    customer_id,
    count(*) AS account_count,
    sum(balance) AS total_balance,
    count(*) FILTER (status = 'ACTIVE') AS active_account_count
FROM clean_accounts
GROUP BY ALL
