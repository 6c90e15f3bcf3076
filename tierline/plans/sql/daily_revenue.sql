-- uses: clean_orders
SELECT order_date, sum(amount) AS revenue, count(order_id) AS order_count
FROM clean_orders
GROUP BY order_date
