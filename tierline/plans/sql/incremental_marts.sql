-- uses: customer_sales, city_revenue, daily_revenue, judged_orders_before_cutoff
WITH earlier AS (FROM judged_orders_before_cutoff WHERE outcome = 'valid')
SELECT 'customer_sales' AS mart, customer_id, city, NULL::DATE AS order_date, name,
       total_revenue AS revenue, order_count, avg_order_value,
       (SELECT sum(amount) FROM earlier WHERE customer_id = m.customer_id) AS previous_revenue
FROM customer_sales m
UNION ALL
SELECT 'city_revenue', NULL, city, NULL, NULL, revenue, order_count, NULL,
       (SELECT sum(amount) FROM earlier WHERE city = m.city)
FROM city_revenue m
UNION ALL
SELECT 'daily_revenue', NULL, NULL, order_date, NULL, revenue, order_count, NULL,
       (SELECT sum(amount) FROM earlier WHERE order_date IS NOT DISTINCT FROM m.order_date)
FROM daily_revenue m
