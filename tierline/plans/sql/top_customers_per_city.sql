-- uses: customer_sales
SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC, customer_id))::INT
           AS position,
       customer_id, name, total_revenue,
       total_revenue::DOUBLE / sum(total_revenue) OVER (PARTITION BY city) AS revenue_share
FROM customer_sales
QUALIFY position <= 10
