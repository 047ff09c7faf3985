SELECT
    customer_id, first_name, last_name, date_of_birth,
    if(regexp_full_match(pan_number, '[A-Z]{3}[A-Z0-9]{6}[A-Z]'),
        pan_number[:3] || '******' || pan_number[10], pan_number)
        AS pan_number,
    kyc_status, branch_code, email,
    if(length(phone_number) = 10, '******' || phone_number[7:], phone_number) AS phone_number,
    concat_ws(' ', first_name, last_name) AS full_name,
    is_pan_valid,
    2025 - year(date_of_birth) - (month(date_of_birth) > 6)::INT AS customer_age,
    CASE
        WHEN customer_age < 18 THEN 'Minor'
        WHEN customer_age <= 30 THEN 'Young Adult'
        WHEN customer_age <= 50 THEN 'Adult'
        WHEN customer_age <= 65 THEN 'Mature'
        ELSE 'Senior'
    END AS age_group,
    coalesce(kyc_status = 'VERIFIED', false)::INT AS is_kyc_verified,
    file_name,
    ingest_datetime
FROM typed_customers
WHERE customer_id IS NOT NULL
