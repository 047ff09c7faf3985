WITH failures (dataset, column_name, raw_value, ingest_datetime) AS (
    SELECT 'transactions', 'amount', delivered.amount, ingest_datetime
    FROM typed_transactions WHERE amount IS NULL
    UNION ALL
    SELECT 'transactions', 'txn_timestamp', delivered.txn_timestamp, ingest_datetime
    FROM typed_transactions WHERE txn_timestamp IS NULL
    UNION ALL
    SELECT 'accounts', 'balance', delivered.balance, ingest_datetime
    FROM typed_accounts WHERE balance IS NULL
    UNION ALL
    SELECT 'accounts', 'opened_date', delivered.opened_date, ingest_datetime
    FROM typed_accounts WHERE opened_date IS NULL
    UNION ALL
    SELECT 'customers', 'date_of_birth', delivered.date_of_birth, ingest_datetime
    FROM typed_customers WHERE date_of_birth IS NULL
)
SELECT
    dataset, column_name, raw_value,
    if(
        column_name IN ('amount', 'balance')
            AND regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        'overflow',
        'unreadable'
    ) AS reason,
    count(*) AS row_count,
    min(ingest_datetime) AS first_seen_at,
    max(ingest_datetime) AS last_seen_at
FROM failures
WHERE raw_value IS NOT NULL
GROUP BY ALL
