SELECT
    transaction_year, transaction_month, txn_type AS transaction_type, channel_category,
    count(*) FILTER (NOT is_late) AS closed_count,
    coalesce(sum(amount) FILTER (NOT is_late), 0) AS closed_amount,
    count(*) FILTER (is_late) AS late_count,
    sum(amount) FILTER (is_late) AS late_amount,
    max(ingest_datetime) FILTER (is_late) AS last_restated_at
FROM (SELECT *, ingest_datetime >= last_day(txn_timestamp) + INTERVAL 3 DAY AS is_late FROM clean_transactions)
GROUP BY ALL
HAVING bool_or(is_late)
