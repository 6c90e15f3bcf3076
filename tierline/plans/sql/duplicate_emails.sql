-- uses: clean_customers
SELECT customer_id, email, count(*) OVER (PARTITION BY email) AS holders,
       min(customer_id) OVER (PARTITION BY email) AS first_customer_id
FROM clean_customers
QUALIFY holders > 1
