SELECT
    a.account_id,
    a.customer_id,
    a.balance AS stored_balance,
    a.ingest_datetime AS stored_at,
    count(*) AS rejected_updates,
    max(later.ingest_datetime) AS last_rejected_at,
    count(*) FILTER (later.balance < 0) AS negative_updates,
    min(later.balance) AS lowest_balance
FROM clean_accounts AS a
JOIN typed_accounts AS later ON later.account_id = a.account_id AND later.ingest_datetime > a.ingest_datetime
GROUP BY ALL
