-- Each file's header names, beside the columns that its feed expects.
SELECT
    dataset,
    file_name,
    [lower(trim(field, ' ')) FOR field IN fields] AS names,
    CASE dataset
        WHEN 'branches' THEN ['branch_code', 'branch_name', 'city', 'state', 'region']
        WHEN 'customers' THEN [
            'customer_id', 'first_name', 'last_name', 'date_of_birth', 'pan_number',
            'kyc_status', 'branch_code', 'email', 'phone_number'
        ]
        WHEN 'accounts' THEN [
            'account_id', 'customer_id', 'balance', 'opened_date', 'account_type', 'currency', 'branch_code', 'status'
        ]
        WHEN 'transactions' THEN ['txn_id', 'account_id', 'amount', 'txn_timestamp', 'txn_type', 'channel', 'status']
    END AS expected
FROM landed_lines
WHERE ordinal = 1
