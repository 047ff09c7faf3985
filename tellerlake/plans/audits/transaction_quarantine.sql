SELECT
    delivered.*,
    concat_ws(
        ',',
        if(txn_id IS NULL, 'missing_txn_id', NULL),
        if(account_id IS NULL, 'missing_account_id', NULL),
        if(amount IS NULL, 'bad_amount', NULL),
        if(amount <= 0, 'amount_not_positive', NULL),
        if(status IN ('SUCCESS', 'FAILED', 'PENDING'), NULL, 'bad_status')
    ) AS reasons
FROM typed_transactions
WHERE reasons != ''
