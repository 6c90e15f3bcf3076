-- uses: daily_revenue, governed_customers
SELECT viewer_group,
       (SELECT coalesce(sum(revenue), 0) FROM daily_revenue) AS total_revenue,
       (SELECT coalesce(sum(order_count), 0)::BIGINT FROM daily_revenue) AS total_orders,
       count(customer_id) AS total_customers
FROM (VALUES ('admins'), ('data_engineers'), ('analysts')) viewers(viewer_group)
LEFT JOIN governed_customers USING (viewer_group)
GROUP BY viewer_group
