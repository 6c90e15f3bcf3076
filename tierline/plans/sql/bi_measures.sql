-- uses: daily_revenue, customer_sales, quarantine_counts, quality_report
SELECT coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(order_count), 0)::BIGINT AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM customer_sales) AS total_customers,
       (SELECT sum(failed_records)::BIGINT FROM quarantine_counts) AS failed_records,
       (SELECT avg((status = 'PASS')::INT) FROM quality_report) AS dq_pass_ratio
FROM daily_revenue
