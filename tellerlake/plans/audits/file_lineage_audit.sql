WITH sightings (dataset, file_name, ingest_datetime, stage) AS (
    SELECT 'transactions', file_name, ingest_datetime, 'delivered' FROM raw_transactions
    UNION ALL SELECT 'transactions', file_name, ingest_datetime, 'valid' FROM valid_transactions
    UNION ALL SELECT 'transactions', file_name, ingest_datetime, 'stored' FROM clean_transactions
    UNION ALL SELECT 'accounts', file_name, ingest_datetime, 'delivered' FROM raw_accounts
    UNION ALL SELECT 'accounts', file_name, ingest_datetime, 'valid' FROM stage_accounts
    UNION ALL SELECT 'accounts', file_name, ingest_datetime, 'stored' FROM clean_accounts
    UNION ALL SELECT 'customers', file_name, ingest_datetime, 'delivered' FROM raw_customers
    UNION ALL SELECT 'customers', file_name, ingest_datetime, 'valid' FROM stage_customers
    UNION ALL SELECT 'customers', file_name, ingest_datetime, 'stored' FROM clean_customers
    UNION ALL SELECT 'branches', file_name, ingest_datetime, 'delivered' FROM raw_branches
    UNION ALL SELECT 'branches', file_name, ingest_datetime, 'valid' FROM stage_branches
    UNION ALL SELECT 'branches', file_name, ingest_datetime, 'stored' FROM clean_branches
)
SELECT
    dataset,
    file_name,
    min(ingest_datetime) AS first_ingested_at,
    count(*) FILTER (stage = 'delivered') AS delivered_rows,
    count(*) FILTER (stage = 'delivered') - count(*) FILTER (stage = 'valid') AS rejected_rows,
    count(*) FILTER (stage = 'valid') - count(*) FILTER (stage = 'stored') AS superseded_rows,
    count(*) FILTER (stage = 'stored') AS stored_rows
FROM sightings
GROUP BY ALL
