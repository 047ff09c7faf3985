SELECT
    txn_id, account_id, channel, amount,
    quantile_disc(amount, 0.5) OVER w AS median_amount,
    count(*) OVER w AS group_size,
    amount / median_amount AS times_median
FROM clean_transactions
WINDOW w AS (PARTITION BY account_id, channel)
QUALIFY group_size >= 10 AND amount > 10 * median_amount
