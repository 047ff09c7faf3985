SELECT m.* REPLACE (v.full_name AS full_name, v.customer_age AS customer_age, v.kyc_status AS kyc_status)
FROM clean_customers AS v
JOIN customer_360_current AS m ON m.customer_id = v.customer_id
