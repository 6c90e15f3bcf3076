-- uses: daily_revenue, judged_orders_before_cutoff
WITH published AS (
    SELECT order_date, sum(amount) AS revenue, count(order_id) AS order_count
    FROM judged_orders_before_cutoff
    WHERE outcome = 'valid'
    GROUP BY order_date
)
SELECT coalesce(o.order_date, n.order_date) AS order_date,
       coalesce(o.revenue, 0) AS previous_revenue, coalesce(o.order_count, 0) AS previous_order_count,
       coalesce(n.revenue, 0) AS revenue, coalesce(n.order_count, 0) AS order_count,
       coalesce(n.revenue, 0) - coalesce(o.revenue, 0) AS revenue_change
FROM published o FULL JOIN daily_revenue n ON o.order_date IS NOT DISTINCT FROM n.order_date
WHERE o IS DISTINCT FROM n
