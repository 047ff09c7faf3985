SELECT
    numbers['customer_id'] AS customer_id,
    texts['first_name'] AS first_name,
    texts['last_name'] AS last_name,
    texts['date_of_birth'] AS date_of_birth,
    texts['pan_number'] AS pan_number,
    texts['kyc_status'] AS kyc_status,
    texts['branch_code'] AS branch_code,
    texts['email'] AS email,
    texts['phone_number'] AS phone_number,
    rescued_data, ragged_line, file_name, ingest_datetime
FROM landed_records
WHERE dataset = 'customers'
