-- uses: enriched_orders
-- The average is rounded half up to millionths in whole numbers, since avg() would give a double.
SELECT customer_id, sum(amount) AS total_revenue, count(order_id) AS order_count,
       (((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(30, 0) * 0.000001
           AS avg_order_value,
       name, city
FROM enriched_orders
GROUP BY customer_id, name, city
