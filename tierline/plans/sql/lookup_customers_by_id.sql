SELECT customer_id, c.customer_id IS NOT NULL AS found, name, email, phone, city, created_at
FROM (SELECT DISTINCT customer_id FROM api_requests WHERE customer_id IS NOT NULL)
LEFT JOIN shop_customers c USING (customer_id)
