SELECT
    a.branch_code,
    a.currency,
    CASE
        WHEN c.customer_id IS NULL THEN 'NO_CUSTOMER'
        WHEN c.kyc_status IN ('PENDING', 'REJECTED') THEN c.kyc_status
        ELSE 'INVALID'
    END AS kyc_group,
    count(*) AS account_count,
    count(DISTINCT a.customer_id) AS customer_count,
    sum(balance) AS total_balance,
    sum(successes)::BIGINT AS transaction_count,
    sum(successful_amount) AS transaction_amount
FROM account_totals AS a
LEFT JOIN current_customers AS c ON c.customer_id = a.customer_id
WHERE a.status != 'CLOSED' AND c.kyc_status IS DISTINCT FROM 'VERIFIED'
GROUP BY ALL
