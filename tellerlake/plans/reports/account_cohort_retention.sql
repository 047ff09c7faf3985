WITH members AS (
    SELECT
        account_id::BIGINT AS account_id,
        date_trunc('month', opened_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_accounts
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_since_opening,
    cohort_size,
    count(DISTINCT account_id) AS accounts_in_use,
    accounts_in_use / cohort_size AS retention_rate
FROM members
JOIN postings USING (account_id)
WHERE months_since_opening >= 0
GROUP BY cohort_month, months_since_opening, cohort_size
