-- Every bronze account record, typed and standardized, with the row as delivered.
SELECT
    account_id::VARCHAR AS account_id,
    customer_id::VARCHAR AS customer_id,
    CASE WHEN regexp_full_match(r.balance, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(round(try_cast(r.balance AS DECIMAL(38, 12)), 2) AS DECIMAL(18, 2))
    END AS balance,
    CASE WHEN regexp_full_match(
            r.opened_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
        THEN try_cast(left(trim(r.opened_date), 10) AS DATE)
    END AS opened_date,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(account_type, ' ')), ' ')], ' ') AS account_type,
    upper(trim(currency, ' ')) AS currency,
    upper(trim(branch_code, ' ')) AS branch_code,
    upper(trim(status, ' ')) AS status,
    file_name,
    ingest_datetime,
    r AS delivered
FROM raw_accounts AS r
