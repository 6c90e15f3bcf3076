-- uses: customer_sales, city_revenue, daily_revenue
SELECT 'gold.customer_sales' AS table_name, count(*) AS row_count,
       coalesce(sum(total_revenue), 0) AS revenue,
       coalesce(sum(order_count), 0)::BIGINT AS order_count, max(total_revenue) AS top_revenue
FROM customer_sales
UNION ALL
SELECT 'gold.city_revenue', count(*), coalesce(sum(revenue), 0),
       coalesce(sum(order_count), 0)::BIGINT, max(revenue)
FROM city_revenue
UNION ALL
SELECT 'gold.daily_revenue', count(*), coalesce(sum(revenue), 0),
       coalesce(sum(order_count), 0)::BIGINT, max(revenue)
FROM daily_revenue
