WITH months AS (
    SELECT channel_category, month_start, count(*) AS transaction_count, sum(amount) AS total_amount
    FROM postings
    GROUP BY ALL
)
SELECT
    m.*,
    m.total_amount / month_ago.total_amount - 1 AS month_growth,
    m.total_amount / year_ago.total_amount - 1 AS year_growth,
    sum(m.total_amount) OVER (PARTITION BY m.channel_category, year(m.month_start) ORDER BY m.month_start)
        AS year_to_date_amount
FROM months AS m
LEFT JOIN months AS month_ago
    ON month_ago.channel_category = m.channel_category AND month_ago.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.channel_category = m.channel_category AND year_ago.month_start = m.month_start - INTERVAL 1 YEAR
