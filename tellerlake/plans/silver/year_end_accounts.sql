-- The accounts table as it stood when 2025 began.
SELECT * EXCLUDE (replaced_at)
FROM account_states
WHERE ingest_datetime < '2025-01-01' AND (replaced_at IS NULL OR replaced_at >= '2025-01-01')
