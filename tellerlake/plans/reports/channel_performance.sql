SELECT
    date_trunc('month', txn_timestamp)::DATE AS month_start,
    channel,
    count(*) FILTER (status = 'SUCCESS') AS success_count,
    count(*) FILTER (status = 'FAILED') AS failed_count,
    count(*) FILTER (status = 'PENDING') AS pending_count,
    failed_count / nullif(success_count + failed_count, 0) AS failure_rate,
    coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0) AS successful_amount,
    (list(amount ORDER BY amount) FILTER (status = 'SUCCESS'))[(success_count + 1) // 2] AS median_amount
FROM clean_transactions
GROUP BY month_start, channel
