-- uses: enriched_orders
SELECT city, sum(amount) AS revenue, count(order_id) AS order_count
FROM enriched_orders
GROUP BY city
