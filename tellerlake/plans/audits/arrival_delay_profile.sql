WITH delays AS (
    SELECT channel_category, amount, (ingest_datetime::DATE - txn_timestamp::DATE)::INT AS delay_days
    FROM clean_transactions
)
SELECT
    channel_category,
    delay_days,
    count(*) AS transaction_count,
    sum(amount) AS total_amount,
    max(reached) FILTER (delay_days IS NOT NULL) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY channel_category, delay_days IS NULL ORDER BY delay_days) AS reached
    FROM delays
)
GROUP BY ALL
