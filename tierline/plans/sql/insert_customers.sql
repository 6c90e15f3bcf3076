-- uses: parsed_requests, validate_customer_requests
WITH screened AS (
    SELECT *, coalesce(refusal, if(is_valid, NULL, 422)) AS code
    FROM parsed_requests JOIN validate_customer_requests USING (request_id)
    WHERE method = 'POST'
), winners AS (
    SELECT * FROM screened ANTI JOIN shop_customers ON email = texts['email']
    WHERE code IS NULL
    QUALIFY request_id = min(request_id) OVER (PARTITION BY texts['email'])
), added AS (
    SELECT request_id,
           (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
               + row_number() OVER (ORDER BY request_id) AS customer_id,
           texts['name'] AS name, texts['email'] AS email, texts['phone'] AS phone,
           texts['city'] AS city, received_at AS created_at
    FROM winners
)
SELECT request_id, coalesce(code, if(added.customer_id IS NULL, 409, 201)) AS status_code,
       added.* EXCLUDE (request_id)
FROM screened LEFT JOIN added USING (request_id)
