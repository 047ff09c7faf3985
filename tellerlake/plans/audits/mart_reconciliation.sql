WITH weighted AS (
    SELECT
        a.balance,
        t.amount,
        (SELECT count(*) FROM clean_branches AS b WHERE b.branch_code = a.branch_code) AS branch_versions,
        (SELECT count(*) FROM clean_customers AS c WHERE c.customer_id = a.customer_id) AS customer_versions
    FROM clean_accounts AS a
    FULL JOIN (
        SELECT account_id::VARCHAR AS account_id, sum(amount) AS amount FROM clean_transactions GROUP BY ALL
    ) AS t
        USING (account_id)
),
counted (mart, measure_name, money, times) AS (
    SELECT 'transaction_summary', 'amount', amount, 1 FROM weighted
    UNION ALL SELECT 'branch_summary', 'amount', amount, branch_versions FROM weighted
    UNION ALL SELECT 'customer_360', 'amount', amount, customer_versions FROM weighted
    UNION ALL SELECT 'account_summary', 'balance', balance, greatest(branch_versions, 1) FROM weighted
    UNION ALL SELECT 'branch_summary', 'balance', balance, branch_versions FROM weighted
    UNION ALL SELECT 'customer_360', 'balance', balance, customer_versions FROM weighted
),
stated (mart, measure_name, money) AS (
    SELECT 'transaction_summary', 'amount', sum(total_transaction_amount) FROM transaction_summary
    UNION ALL SELECT 'branch_summary', 'amount', sum(total_transaction_amount) FROM branch_summary
    UNION ALL SELECT 'customer_360', 'amount', sum(total_transaction_amount) FROM customer_360
    UNION ALL SELECT 'account_summary', 'balance', sum(total_balance) FROM account_summary
    UNION ALL SELECT 'branch_summary', 'balance', sum(total_balance) FROM branch_summary
    UNION ALL SELECT 'customer_360', 'balance', sum(total_balance) FROM customer_360
)
SELECT
    mart,
    measure_name,
    coalesce(sum(counted.money), 0) AS silver_total,
    coalesce(sum(counted.money) FILTER (times = 0), 0) AS dropped_total,
    coalesce(sum(counted.money * (times - 1)) FILTER (times > 0), 0) AS repeated_total,
    coalesce(stated.money, 0) AS mart_total
FROM stated
LEFT JOIN counted USING (mart, measure_name)
GROUP BY ALL
