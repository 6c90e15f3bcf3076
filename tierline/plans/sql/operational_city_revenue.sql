SELECT coalesce(c.city, 'Unknown') AS city, sum(amount) AS revenue
FROM shop_orders JOIN shop_customers c USING (customer_id)
GROUP BY c.city
