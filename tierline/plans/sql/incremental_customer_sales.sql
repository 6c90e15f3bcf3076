-- uses: customer_sales, judged_orders_before_cutoff
WITH published AS (
    SELECT customer_id, sum(amount) AS total_revenue, count(order_id) AS order_count,
           (((sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(30, 0)
               * 0.000001 AS avg_order_value,
           name, city
    FROM judged_orders_before_cutoff
    WHERE outcome = 'valid'
    GROUP BY customer_id, name, city
)
SELECT customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.total_revenue AS previous_revenue, n.total_revenue, n.order_count, n.avg_order_value,
       n.name, n.city
FROM published o FULL JOIN customer_sales n USING (customer_id)
WHERE o IS DISTINCT FROM n
