WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) - row_number() OVER (
            PARTITION BY customer_id, first_name, last_name, date_of_birth,
                pan_number, kyc_status, branch_code, email, phone_number
            ORDER BY valid_from
        ) AS run
    FROM clean_customers
)
SELECT * EXCLUDE (run)
FROM (
    SELECT
        customer_id, first_name, last_name, date_of_birth, pan_number, kyc_status, branch_code, email, phone_number,
        run,
        min(valid_from) AS valid_from,
        if(bool_or(is_current), NULL, max(valid_to)) AS valid_to,
        bool_or(is_current) AS is_current,
        count(*) AS delivery_count
    FROM numbered
    GROUP BY ALL
)
