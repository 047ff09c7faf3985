SELECT
    txn_id, account_id, txn_timestamp,
    row_number() OVER w AS entry_no,
    if(transaction_direction = 'INBOUND', amount, -amount) AS signed_amount,
    sum(signed_amount) OVER w AS running_net
FROM postings
WHERE transaction_direction IN ('INBOUND', 'OUTBOUND')
WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp, txn_id)
