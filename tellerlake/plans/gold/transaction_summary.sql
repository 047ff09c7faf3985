-- The mean is worked out in whole millionths, because DuckDB's own would be a double.
SELECT
    transaction_year, transaction_month, txn_type AS transaction_type, channel_category,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'SUCCESS') AS successful_transaction_count,
    count(*) FILTER (status != 'SUCCESS') AS failed_transactions_count,
    sum(amount) AS total_transaction_amount,
    (((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::BIGINT * 0.000001 AS average_transaction_amount
FROM clean_transactions
GROUP BY ALL
