SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-06-30' - max(txn_timestamp)::DATE)::INT AS recency_days,
        count(*) AS frequency,
        sum(amount) AS monetary
    FROM postings AS p
    JOIN clean_accounts AS a ON a.account_id = p.account_id::VARCHAR
    JOIN current_customers USING (customer_id)
    WHERE txn_timestamp < '2025-07-01'
    GROUP BY customer_id
)
