-- uses: enriched_orders
SELECT ['city_month', 'city', 'month', 'total'][grouping(city, order_month) + 1] AS grain,
       city, order_month, coalesce(sum(amount), 0) AS revenue, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS buying_customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM enriched_orders)
GROUP BY CUBE (city, order_month)
