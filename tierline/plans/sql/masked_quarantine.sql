-- uses: quarantine_customers
SELECT customer_id, name, '***@' || split(email, '@')[2] AS email,
       '******' || right(phone, 4) AS phone, city, _quarantine_reason
FROM quarantine_customers
