SELECT * FROM customer_360_current
