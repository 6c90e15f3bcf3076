-- uses: daily_revenue
SELECT (row_number() OVER (ORDER BY order_date NULLS FIRST))::INT AS position, *
FROM daily_revenue
