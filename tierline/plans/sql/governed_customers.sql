-- uses: clean_customers
SELECT unnest(['admins', 'data_engineers']) AS viewer_group, customer_id, name, email, phone, city
FROM clean_customers
UNION ALL
SELECT 'analysts', customer_id, name, '***@' || split(email, '@')[2], '******' || right(phone, 4), city
FROM clean_customers
WHERE city IN ('Chennai', 'Bangalore', 'Hyderabad')
