SELECT
    customer_id,
    column_name,
    count(*) AS exposed_versions,
    min(valid_from) AS first_exposed_at,
    bool_or(is_current) AS exposed_now
FROM (
    SELECT *, 'pan_number' AS column_name
    FROM clean_customers
    WHERE NOT regexp_full_match(pan_number, '([A-Z]{3}\*{6}[A-Z])?')
    UNION ALL
    SELECT *, 'phone_number'
    FROM clean_customers
    WHERE NOT regexp_full_match(phone_number, '(\*{6}\d{4})?')
)
GROUP BY ALL
