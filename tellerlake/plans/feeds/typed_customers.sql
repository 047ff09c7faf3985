-- Every bronze customer record, typed and standardized but not masked, with the row as delivered.
SELECT
    customer_id::VARCHAR AS customer_id,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(first_name, ' ')), ' ')], ' ') AS first_name,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(last_name, ' ')), ' ')], ' ') AS last_name,
    CASE WHEN regexp_full_match(
            r.date_of_birth, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
        THEN try_cast(left(trim(r.date_of_birth), 10) AS DATE)
    END AS date_of_birth,
    upper(trim(pan_number, ' ')) AS pan_number,
    upper(trim(kyc_status, ' ')) AS kyc_status,
    upper(trim(branch_code, ' ')) AS branch_code,
    regexp_replace(lower(email), '[^a-z0-9._@-]', '', 'g') AS email,
    regexp_replace(phone_number, '\D', '', 'g') AS phone_number,
    coalesce(regexp_full_match(upper(trim(r.pan_number, ' ')), '[A-Z]{5}[0-9]{4}[A-Z]'), false)::INT AS is_pan_valid,
    file_name,
    ingest_datetime,
    r AS delivered
FROM raw_customers AS r
