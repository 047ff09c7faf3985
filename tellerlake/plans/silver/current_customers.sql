SELECT * FROM clean_customers WHERE is_current
