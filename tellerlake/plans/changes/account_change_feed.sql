WITH images AS (
    SELECT
        *,
        ingest_datetime AS commit_time,
        if(ingest_datetime = min(ingest_datetime) OVER (PARTITION BY account_id), 'insert', 'update_postimage')
            AS change_type
    FROM account_states
    UNION ALL
    SELECT *, replaced_at, 'update_preimage' FROM account_states WHERE replaced_at IS NOT NULL
)
SELECT
    account_id, commit_time, change_type,
    customer_id, balance, opened_date, account_type, currency, branch_code, status,
    file_name, ingest_datetime
FROM images
