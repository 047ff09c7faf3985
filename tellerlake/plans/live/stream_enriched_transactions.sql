SELECT
    t.txn_id, t.account_id, t.txn_timestamp, t.amount, t.status, t.channel_category,
    a.customer_id, a.account_category, a.currency, a.branch_code, c.age_group, c.kyc_status, b.branch_type, b.region
FROM clean_transactions AS t
LEFT JOIN clean_accounts AS a ON a.account_id = t.account_id::VARCHAR
LEFT JOIN current_customers AS c ON c.customer_id = a.customer_id
LEFT JOIN current_branches AS b ON b.branch_code = a.branch_code
