-- uses: customer_sales
SELECT (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS position,
       customer_id, name, total_revenue, order_count
FROM customer_sales
QUALIFY position <= 10
