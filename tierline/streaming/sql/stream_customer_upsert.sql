-- uses: judged_customers
SELECT customer_id, outcome, name, email, phone, city, _ingested_at FROM judged_customers
