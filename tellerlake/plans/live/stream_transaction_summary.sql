SELECT
    s.*,
    (
        SELECT max(t.ingest_datetime)
        FROM clean_transactions AS t
        WHERE t.transaction_year IS NOT DISTINCT FROM s.transaction_year
            AND t.transaction_month IS NOT DISTINCT FROM s.transaction_month
            AND t.txn_type IS NOT DISTINCT FROM s.transaction_type
            AND t.channel_category = s.channel_category
    ) AS last_changed_at
FROM transaction_summary AS s
