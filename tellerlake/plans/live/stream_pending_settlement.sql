WITH pending AS (
    SELECT *, ingest_datetime + INTERVAL 168 HOUR AS deadline
    FROM valid_transactions
    WHERE status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY delivery_no) = 1
)
SELECT
    p.txn_id, p.account_id, p.amount, p.channel,
    p.ingest_datetime AS pending_at,
    coalesce(answer.status, if((SELECT max(ingest_datetime) FROM raw_transactions) > p.deadline, 'OVERDUE', 'OPEN'))
        AS outcome,
    answer.ingest_datetime AS resolved_at
FROM pending AS p
LEFT JOIN valid_transactions AS answer
    ON answer.txn_id = p.txn_id
    AND answer.status != 'PENDING'
    AND answer.ingest_datetime BETWEEN p.ingest_datetime AND p.deadline
QUALIFY row_number() OVER (PARTITION BY p.txn_id ORDER BY answer.delivery_no) = 1
