SELECT
    customer_id, currency, month_start,
    coalesce(sum(amount) FILTER (transaction_direction = 'INBOUND'), 0) AS inflow,
    coalesce(sum(amount) FILTER (transaction_direction = 'OUTBOUND'), 0) AS outflow,
    inflow - outflow AS net_flow,
    count(*) AS transaction_count,
    count(DISTINCT p.account_id) AS accounts_used
FROM postings AS p
JOIN clean_accounts AS a ON a.account_id = p.account_id::VARCHAR
WHERE transaction_direction IN ('INBOUND', 'OUTBOUND')
GROUP BY customer_id, currency, month_start
