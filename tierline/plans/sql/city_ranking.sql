-- uses: city_revenue
SELECT (row_number() OVER (ORDER BY revenue DESC, city))::INT AS position, *
FROM city_revenue
