-- uses: standard_customer_versions
WITH winners AS (
    SELECT customer_id, name, email, phone, coalesce(nullif(city, ''), 'Unknown') AS city,
           _ingested_at AS valid_from
    FROM standard_customer_versions
    WHERE customer_id IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY customer_id, _ingested_at)
), changes AS (
    SELECT * FROM winners
    QUALIFY [name, email, phone, city] IS DISTINCT FROM
            lag([name, email, phone, city]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER versions)::INT AS version_no, name, email, phone, city,
       valid_from, lead(valid_from) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from)
