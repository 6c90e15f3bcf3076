WITH sales AS (SELECT * FROM shop_orders JOIN shop_customers USING (customer_id)),
leader AS (
    SELECT customer_id, name, sum(amount) AS total_spent, count(*) AS order_count
    FROM sales GROUP BY customer_id, name ORDER BY total_spent DESC, customer_id LIMIT 5
), place AS (
    SELECT coalesce(city, 'Unknown') AS city, sum(amount) AS revenue FROM sales GROUP BY sales.city
)
SELECT coalesce(sum(amount), 0) AS total_revenue, count(*) AS total_orders,
       (SELECT count(*) FROM shop_customers) AS total_customers,
       (SELECT coalesce(list(leader ORDER BY total_spent DESC, customer_id), []) FROM leader)
           AS top_customers,
       (SELECT coalesce(list(place ORDER BY revenue DESC, city), []) FROM place) AS revenue_by_city
FROM shop_orders
