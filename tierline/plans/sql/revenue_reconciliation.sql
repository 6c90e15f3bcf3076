-- uses: judged_orders, daily_revenue
WITH source AS (
    SELECT s.order_date, sum(s.amount) AS total,
           sum(if(outcome IS NULL, s.amount, 0)) AS missing,
           sum(if(outcome != 'valid', s.amount, 0)) AS rejected
    FROM shop_orders s LEFT JOIN judged_orders USING (order_id)
    GROUP BY s.order_date
)
SELECT coalesce(s.order_date, m.order_date) AS order_date, coalesce(total, 0) AS source_revenue,
       coalesce(missing, 0) AS not_landed, coalesce(rejected, 0) AS quarantined,
       coalesce(revenue, 0) - coalesce(total - missing - rejected, 0) AS other_difference,
       coalesce(revenue, 0) AS mart_revenue
FROM source s FULL JOIN daily_revenue m ON s.order_date IS NOT DISTINCT FROM m.order_date
