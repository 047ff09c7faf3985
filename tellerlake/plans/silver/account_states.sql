-- The record of each account that stood after each of its loads, and the time of its next such load.
SELECT *, lead(ingest_datetime) OVER (PARTITION BY account_id ORDER BY ingest_datetime) AS replaced_at
FROM (
    SELECT *
    FROM stage_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account_id, ingest_datetime
        ORDER BY file_name DESC, customer_id DESC, balance DESC, opened_date DESC NULLS LAST,
            account_type DESC NULLS LAST, currency DESC NULLS LAST, branch_code DESC NULLS LAST, status DESC
    ) = 1
)
