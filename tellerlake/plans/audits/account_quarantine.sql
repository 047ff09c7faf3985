SELECT
    delivered.*,
    concat_ws(
        ',',
        if(account_id IS NULL, 'missing_account_id', NULL),
        if(customer_id IS NULL, 'missing_customer_id', NULL),
        if(balance IS NULL, 'bad_balance', NULL),
        if(balance < 0, 'negative_balance', NULL),
        if(status IN ('ACTIVE', 'DORMANT', 'CLOSED'), NULL, 'bad_status')
    ) AS reasons
FROM typed_accounts
WHERE reasons != ''
