SELECT
    *,
    rank() OVER (PARTITION BY month_start, region ORDER BY total_amount DESC)::INT AS region_rank,
    total_amount / sum(total_amount) OVER (PARTITION BY month_start, region) AS region_share
FROM (
    SELECT month_start, branch_code, region, branch_type, count(*) AS transaction_count, sum(amount) AS total_amount
    FROM postings AS p
    JOIN clean_accounts AS a ON a.account_id = p.account_id::VARCHAR
    JOIN current_branches USING (branch_code)
    GROUP BY ALL
)
