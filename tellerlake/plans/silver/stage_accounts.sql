SELECT
    account_id, customer_id, balance, opened_date, account_type, currency, branch_code, status,
    CASE
        WHEN account_type IN ('Savings', 'Salary') THEN 'Retail'
        WHEN account_type = 'Current' THEN 'Business'
        WHEN account_type = 'Fixed Deposit' THEN 'Investment'
        ELSE 'Other'
    END AS account_category,
    CASE
        WHEN balance <= 50000 THEN 'Low'
        WHEN balance < 250000 THEN 'Medium'
        WHEN balance < 500000 THEN 'High'
        ELSE 'Premium'
    END AS balance_segment,
    2025 - year(opened_date) - (month(opened_date) > 6)::INT AS account_age_years,
    (status = 'ACTIVE')::INT AS is_active,
    file_name,
    ingest_datetime
FROM typed_accounts
WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND balance >= 0 AND status IN ('ACTIVE', 'DORMANT', 'CLOSED')
