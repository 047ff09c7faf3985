SELECT
    numbers['account_id'] AS account_id,
    numbers['customer_id'] AS customer_id,
    texts['balance'] AS balance,
    texts['opened_date'] AS opened_date,
    texts['account_type'] AS account_type,
    texts['currency'] AS currency,
    texts['branch_code'] AS branch_code,
    texts['status'] AS status,
    rescued_data, ragged_line, file_name, ingest_datetime
FROM landed_records
WHERE dataset = 'accounts'
