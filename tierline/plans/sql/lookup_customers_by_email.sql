-- uses: parsed_requests
SELECT email, count(customer_id) AS holders, min(customer_id) AS customer_id,
       arg_min(name, customer_id) AS name
FROM (SELECT DISTINCT texts['email'] AS email FROM parsed_requests
      WHERE resource = 'customers' AND types['email'] = 'VARCHAR')
LEFT JOIN shop_customers USING (email)
GROUP BY email
