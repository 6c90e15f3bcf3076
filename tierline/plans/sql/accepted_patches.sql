-- uses: parsed_requests, validate_customer_requests
WITH eligible AS (
    SELECT request_id, customer_id, types, texts, nullif(texts['email'], email) AS wanted
    FROM parsed_requests JOIN validate_customer_requests USING (request_id)
    JOIN shop_customers USING (customer_id)
    WHERE method = 'PUT' AND refusal IS NULL AND is_valid
)
SELECT * FROM eligible ANTI JOIN shop_customers ON email = wanted
QUALIFY wanted IS NULL OR customer_id = arg_min(customer_id, request_id) OVER (PARTITION BY wanted)
