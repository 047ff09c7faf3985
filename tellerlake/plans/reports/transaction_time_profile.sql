SELECT
    transaction_day_type, transaction_time_period, transaction_direction, amount_segment,
    count(*) AS transaction_count,
    count(DISTINCT account_id) AS account_count,
    sum(amount) AS total_amount,
    count(*) FILTER (status = 'SUCCESS') / count(*) AS success_rate,
    count(*) / (SELECT count(*) FROM clean_transactions) AS share_of_transactions
FROM clean_transactions
GROUP BY transaction_day_type, transaction_time_period, transaction_direction, amount_segment
