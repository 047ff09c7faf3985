-- The transactions that moved money at a known time.
SELECT *, date_trunc('month', txn_timestamp)::DATE AS month_start
FROM clean_transactions
WHERE status = 'SUCCESS' AND txn_timestamp IS NOT NULL
