-- uses: enriched_orders
SELECT order_date, city, sum(amount) AS revenue, count(order_id) AS order_count
FROM enriched_orders
GROUP BY order_date, city
