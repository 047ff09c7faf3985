SELECT
    txn_id, account_id, amount, txn_timestamp, txn_type, channel, status,
    CASE txn_type WHEN 'DEBIT' THEN 'OUTBOUND' WHEN 'CREDIT' THEN 'INBOUND' ELSE 'UNKNOWN' END AS transaction_direction,
    CASE
        WHEN amount <= 500 THEN 'Micro'
        WHEN amount <= 2500 THEN 'Small'
        WHEN amount <= 10000 THEN 'Medium'
        WHEN amount <= 50000 THEN 'Large'
        ELSE 'High'
    END AS amount_segment,
    CASE
        WHEN hour(txn_timestamp) BETWEEN 6 AND 11 THEN 'Morning'
        WHEN hour(txn_timestamp) BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN hour(txn_timestamp) BETWEEN 17 AND 20 THEN 'Evening'
        ELSE 'Night'
    END AS transaction_time_period,
    if(isodow(txn_timestamp) >= 6, 'Weekend', 'Weekday') AS transaction_day_type,
    year(txn_timestamp)::INT AS transaction_year,
    month(txn_timestamp)::INT AS transaction_month,
    monthname(txn_timestamp) AS transaction_month_name,
    CASE
        WHEN channel IN ('UPI', 'NET_BANKING') THEN 'Digital Payment'
        WHEN channel IN ('IMPS', 'NEFT', 'RTGS') THEN 'Bank Transfer'
        WHEN channel = 'POS' THEN 'Card Payment'
        WHEN channel = 'ATM' THEN 'Cash Withdrawal'
        ELSE 'Other'
    END AS channel_category,
    (status = 'SUCCESS')::INT AS is_successfull,
    file_name,
    ingest_datetime
FROM valid_transactions
WHERE delivery_no = 1
