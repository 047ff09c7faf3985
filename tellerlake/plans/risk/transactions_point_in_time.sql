SELECT
    t.txn_id, t.account_id, t.txn_timestamp, t.amount,
    a.customer_id, a.status AS account_status, a.branch_code, c.kyc_status, b.region
FROM clean_transactions AS t
LEFT JOIN account_states AS a
    ON a.account_id = t.account_id::VARCHAR
    AND a.ingest_datetime <= t.txn_timestamp AND t.txn_timestamp < coalesce(a.replaced_at, 'infinity')
LEFT JOIN clean_customers AS c
    ON c.customer_id = a.customer_id
    AND c.valid_from <= t.txn_timestamp AND t.txn_timestamp < coalesce(c.valid_to, 'infinity')
LEFT JOIN clean_branches AS b
    ON b.branch_code = a.branch_code
    AND b.valid_from <= t.txn_timestamp AND t.txn_timestamp < coalesce(b.valid_to, 'infinity')
