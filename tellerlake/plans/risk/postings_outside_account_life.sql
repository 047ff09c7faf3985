WITH closures AS (
    SELECT account_id, min(ingest_datetime) AS closed_at
    FROM account_states AS s
    WHERE NOT EXISTS (
        SELECT 1
        FROM account_states AS later
        WHERE later.account_id = s.account_id AND later.ingest_datetime >= s.ingest_datetime
            AND later.status != 'CLOSED'
    )
    GROUP BY account_id
)
SELECT
    txn_id, p.account_id, customer_id, txn_timestamp, amount, opened_date, closed_at,
    CASE
        WHEN txn_timestamp::DATE < opened_date THEN 'before_opening'
        WHEN txn_timestamp > closed_at THEN 'after_closing'
    END AS reason
FROM postings AS p
JOIN clean_accounts AS a ON a.account_id = p.account_id::VARCHAR
LEFT JOIN closures ON closures.account_id = a.account_id
WHERE reason IS NOT NULL
