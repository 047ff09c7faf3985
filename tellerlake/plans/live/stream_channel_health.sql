SELECT
    window_start,
    channel_category,
    count(*) FILTER (NOT is_late) AS transaction_count,
    count(*) FILTER (NOT is_late AND status = 'FAILED') AS failed_count,
    count(*) FILTER (NOT is_late AND status = 'PENDING') AS pending_count,
    coalesce(sum(amount) FILTER (NOT is_late), 0) AS total_amount,
    failed_count / nullif(transaction_count, 0) AS failure_rate,
    count(*) FILTER (is_late) AS late_count
FROM (
    SELECT
        *,
        date_trunc('hour', txn_timestamp) AS window_start,
        ingest_datetime > window_start + INTERVAL 49 HOUR AS is_late
    FROM clean_transactions
    WHERE txn_timestamp IS NOT NULL
)
GROUP BY window_start, channel_category
