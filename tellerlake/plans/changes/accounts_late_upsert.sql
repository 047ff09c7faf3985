WITH halves AS (
    SELECT
        account_id,
        max(ingest_datetime) FILTER (NOT is_late) AS stored_at,
        arg_max(balance, ingest_datetime) FILTER (NOT is_late) AS previous_balance,
        max(ingest_datetime) FILTER (is_late) AS late_at
    FROM (SELECT *, month(ingest_datetime) IN (2, 4, 6, 8, 10, 12) AS is_late FROM account_states)
    GROUP BY account_id
)
SELECT
    account_id, customer_id, balance, opened_date, account_type, currency, branch_code, status, ingest_datetime,
    CASE
        WHEN late_at IS NULL THEN 'untouched'
        WHEN stored_at IS NULL THEN 'inserted'
        WHEN late_at > stored_at THEN 'updated'
        ELSE 'ignored'
    END AS outcome,
    previous_balance
FROM clean_accounts
JOIN halves USING (account_id)
