WITH run_starts AS (
    SELECT customer_id, valid_from, kyc_status
    FROM clean_customers
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR kyc_status IS DISTINCT FROM lag(kyc_status) OVER w
),
moves AS (
    SELECT *, lag(kyc_status) OVER w AS from_status, lag(valid_from) OVER w AS since
    FROM run_starts
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    date_trunc('month', valid_from)::DATE AS month_start,
    from_status,
    kyc_status AS to_status,
    count(*) AS transition_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(epoch_us(valid_from) - epoch_us(since)) / 86400e6 AS average_days_before
FROM moves
WHERE since IS NOT NULL
GROUP BY ALL
