WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY currency ORDER BY wealth DESC, customer_id) - 1 AS place,
        count(*) OVER (PARTITION BY currency) AS customers,
        nullif(sum(wealth) OVER (PARTITION BY currency), 0) AS all_wealth
    FROM (SELECT currency, customer_id, sum(balance) AS wealth FROM clean_accounts GROUP BY ALL)
)
SELECT *, sum(balance_share) OVER (PARTITION BY currency ORDER BY decile) AS cumulative_share
FROM (
    SELECT
        currency,
        (1 + 10 * place // customers)::INT AS decile,
        count(*) AS customer_count,
        sum(wealth) AS total_balance,
        min(wealth) AS least_balance,
        sum(wealth) / max(all_wealth) AS balance_share
    FROM ranked
    GROUP BY ALL
)
