-- Every account with the totals of its transactions.
SELECT
    a.*,
    count(t.txn_id) AS transactions,
    count(*) FILTER (t.status = 'SUCCESS') AS successes,
    coalesce(sum(t.amount), 0) AS amount,
    coalesce(sum(t.amount) FILTER (t.status = 'SUCCESS'), 0) AS successful_amount,
    max(t.txn_timestamp) AS last_used_at
FROM clean_accounts AS a
LEFT JOIN clean_transactions AS t ON t.account_id::VARCHAR = a.account_id
GROUP BY ALL
