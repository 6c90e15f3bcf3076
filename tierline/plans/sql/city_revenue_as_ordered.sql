-- uses: clean_orders, customer_history, city_revenue
WITH as_ordered AS (
    SELECT city, sum(amount) AS revenue
    FROM clean_orders JOIN customer_history USING (customer_id)
    WHERE (valid_from <= coalesce(created_at, 'infinity') OR version_no = 1)
      AND (valid_to IS NULL OR created_at < valid_to)
    GROUP BY city
)
SELECT city, coalesce(as_ordered.revenue, 0) AS revenue_as_ordered,
       coalesce(city_revenue.revenue, 0) AS revenue_current
FROM as_ordered FULL JOIN city_revenue USING (city)
