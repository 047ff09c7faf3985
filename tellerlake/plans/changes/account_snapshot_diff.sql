WITH old_book AS (
    SELECT account_id, customer_id, balance, opened_date, account_type, currency, branch_code, status
    FROM year_end_accounts
    WHERE status != 'CLOSED'
),
new_book AS (
    SELECT account_id, customer_id, balance, opened_date, account_type, currency, branch_code, status
    FROM clean_accounts
    WHERE status != 'CLOSED'
)
SELECT
    account_id,
    if(account_id IN (SELECT account_id FROM new_book), 'update_preimage', 'delete') AS change_type,
    * EXCLUDE (account_id)
FROM (FROM old_book EXCEPT FROM new_book)
UNION ALL
SELECT
    account_id,
    if(account_id IN (SELECT account_id FROM old_book), 'update_postimage', 'insert'),
    * EXCLUDE (account_id)
FROM (FROM new_book EXCEPT FROM old_book)
