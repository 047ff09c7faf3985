SELECT
    customer_id, full_name, kyc_status, branch_code, email, phone_number, valid_from, valid_to, is_current,
    CASE
        WHEN month(valid_from) IN (2, 4, 6, 8, 10, 12) THEN 'inserted'
        WHEN month(valid_to) IN (2, 4, 6, 8, 10, 12) THEN 'shortened'
        ELSE 'unchanged'
    END AS outcome
FROM clean_customers
