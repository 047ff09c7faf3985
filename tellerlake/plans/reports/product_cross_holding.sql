WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY account_type) AS holders, count(DISTINCT customer_id) OVER () AS all_holders
    FROM (
        SELECT DISTINCT customer_id, account_type
        FROM clean_accounts
        WHERE status != 'CLOSED' AND account_type IS NOT NULL
    )
)
SELECT
    one.account_type,
    other.account_type AS other_type,
    max(one.holders) AS holder_count,
    count(*) AS both_count,
    both_count / holder_count AS cross_rate,
    cross_rate / max(other.holders / other.all_holders) AS lift
FROM holdings AS one
JOIN holdings AS other ON other.customer_id = one.customer_id AND other.account_type != one.account_type
GROUP BY one.account_type, other.account_type
