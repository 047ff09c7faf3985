SELECT
    CASE grouping(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'bank' END
        AS geo_level,
    region, state, city,
    count(DISTINCT branch_code) AS branch_count,
    count(account_id) AS account_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(balance), 0) AS total_balance,
    coalesce(sum(transactions), 0)::BIGINT AS transaction_count,
    coalesce(sum(amount), 0) AS total_transaction_amount
FROM current_branches
LEFT JOIN account_totals USING (branch_code)
GROUP BY ROLLUP (region, state, city)
