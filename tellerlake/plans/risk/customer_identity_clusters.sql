WITH RECURSIVE held AS (
    SELECT customer_id, 'pan ' || pan_number AS identifier FROM typed_customers WHERE is_pan_valid = 1
    UNION
    SELECT customer_id, 'email ' || email FROM typed_customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, 'phone ' || phone_number
    FROM typed_customers
    WHERE length(phone_number) = 10 AND phone_number != repeat(phone_number[1], 10)
),
links AS (
    SELECT customer_id AS source, identifier AS target FROM held WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT identifier, customer_id FROM held WHERE customer_id IS NOT NULL
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION
    SELECT customer_id, target FROM reach JOIN links ON source = reached
)
SELECT customer_id, min(member)::VARCHAR AS cluster_id, count(member) AS cluster_size
FROM (SELECT customer_id, try_cast(reached AS BIGINT) AS member FROM reach)
GROUP BY customer_id
