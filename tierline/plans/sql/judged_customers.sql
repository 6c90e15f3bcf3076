-- uses: standard_customer_versions
SELECT * EXCLUDE (age)
         REPLACE (if(outcome = 'valid', coalesce(nullif(city, ''), 'Unknown'), city) AS city)
FROM standard_customer_versions
QUALIFY age = min(age) OVER (PARTITION BY customer_id)
