WITH cells AS (
    SELECT
        customer_id, valid_from, file_name,
        unnest([
            'first_name', 'last_name', 'date_of_birth', 'pan_number',
            'kyc_status', 'branch_code', 'email', 'phone_number'
        ]) AS column_name,
        unnest([
            first_name, last_name, date_of_birth::VARCHAR, pan_number, kyc_status, branch_code, email, phone_number
        ]) AS new_value
    FROM clean_customers
)
SELECT customer_id, valid_from AS changed_at, column_name, lag(new_value) OVER w AS old_value, new_value, file_name
FROM cells
WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
