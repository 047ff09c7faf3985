-- Every bronze transaction, typed and standardized, with the row as delivered.
SELECT
    txn_id,
    account_id,
    CASE WHEN regexp_full_match(r.amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(round(try_cast(r.amount AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2))
    END AS amount,
    CASE WHEN regexp_full_match(
            r.txn_timestamp, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
        THEN try_cast(regexp_replace(r.txn_timestamp, '(Z|[+-]\d\d:\d\d)? *$', '') AS TIMESTAMP)
            - coalesce(
                try_cast(trim(regexp_extract(r.txn_timestamp, '[+-]\d\d:\d\d *$'), '+ ') || ':00' AS INTERVAL),
                INTERVAL 0 HOUR
            )
    END AS txn_timestamp,
    upper(trim(txn_type, ' ')) AS txn_type,
    upper(trim(channel, ' ')) AS channel,
    upper(trim(status, ' ')) AS status,
    file_name,
    ingest_datetime,
    r AS delivered
FROM raw_transactions AS r
