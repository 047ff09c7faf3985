WITH months AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
)
SELECT
    month_start, currency, account_category,
    count(*) AS account_count,
    count(*) FILTER (is_active = 1) AS active_account_count,
    sum(balance) AS total_balance
FROM months
JOIN account_states
    ON ingest_datetime < month_start + INTERVAL 1 MONTH
    AND coalesce(replaced_at, 'infinity') >= month_start + INTERVAL 1 MONTH
GROUP BY ALL
