-- Every bronze row against every rule of its feed, and whether the silver flow gets to see that row.
WITH checked AS (
    SELECT
        'transactions' AS dataset,
        ingest_datetime,
        is_accepted AND row_number() OVER (PARTITION BY txn_id, is_accepted) = 1 AS reaches_rules,
        ['txn_id is not null', 'amount is positive', 'account_id is not null', 'status is valid'] AS names,
        [txn_id IS NOT NULL, amount > 0, account_id IS NOT NULL, status IN ('SUCCESS', 'FAILED', 'PENDING')] AS results
    FROM (
        SELECT *, account_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING') AS is_accepted
        FROM typed_transactions
    )
    UNION ALL
    SELECT
        'accounts',
        ingest_datetime,
        customer_id IS NOT NULL AND balance >= 0 AND status IN ('ACTIVE', 'DORMANT', 'CLOSED'),
        ['account_id is not null', 'status is valid'],
        [account_id IS NOT NULL, status IN ('ACTIVE', 'DORMANT', 'CLOSED')]
    FROM typed_accounts
    UNION ALL
    SELECT
        'customers',
        ingest_datetime,
        true,
        ['customer_id is not null', 'branch_code is not null', 'kyc_status is valid', 'PAN format is valid'],
        [
            customer_id IS NOT NULL, branch_code IS NOT NULL,
            kyc_status IN ('VERIFIED', 'PENDING', 'REJECTED'), is_pan_valid = 1
        ]
    FROM typed_customers
    UNION ALL
    SELECT
        'branches',
        ingest_datetime,
        true,
        ['branch_code is not null', 'branch_name is not null', 'city is not null', 'state is not null'],
        [branch_code IS NOT NULL, branch_name IS NOT NULL, city IS NOT NULL, state IS NOT NULL]
    FROM raw_branches
)
SELECT
    dataset, ingest_datetime, reaches_rules,
    unnest(names) AS rule_name,
    coalesce(unnest(results), false) AS passed
FROM checked
