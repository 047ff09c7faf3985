SELECT
    *,
    ingest_datetime AS valid_from,
    lead(ingest_datetime) OVER (PARTITION BY customer_id ORDER BY ingest_datetime) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM stage_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingest_datetime
        ORDER BY file_name DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
            pan_number DESC NULLS LAST, kyc_status DESC NULLS LAST, branch_code DESC NULLS LAST,
            email DESC NULLS LAST, phone_number DESC NULLS LAST, is_pan_valid DESC
    ) = 1
)
