SELECT *, account_count / sum(account_count) OVER (PARTITION BY currency, from_segment) AS share_of_origin
FROM (
    SELECT
        a.currency,
        coalesce(earlier.balance_segment, 'New') AS from_segment,
        a.balance_segment AS to_segment,
        count(*) AS account_count,
        coalesce(sum(earlier.balance), 0) AS balance_before,
        sum(a.balance) AS balance_after
    FROM clean_accounts AS a
    LEFT JOIN year_end_accounts AS earlier USING (account_id)
    GROUP BY ALL
)
