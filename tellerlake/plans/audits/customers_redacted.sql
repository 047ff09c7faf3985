SELECT
    customer_id, full_name, kyc_status, branch_code,
    if(pan_is_exposed, 'REDACTED', pan_number) AS pan_number,
    is_pan_valid,
    if(phone_is_exposed, 'REDACTED', phone_number) AS phone_number,
    if(pan_is_exposed, 1, 0) + if(phone_is_exposed, 1, 0) AS redacted_fields
FROM (
    SELECT
        *,
        NOT regexp_full_match(pan_number, '([A-Z]{3}\*{6}[A-Z])?') AS pan_is_exposed,
        NOT regexp_full_match(phone_number, '(\*{6}\d{4})?') AS phone_is_exposed
    FROM current_customers
)
