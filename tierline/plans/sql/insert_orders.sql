-- uses: parsed_requests, validate_order_requests
WITH decided AS (
    SELECT *, coalesce(refusal, CASE WHEN NOT is_valid THEN 422 WHEN c.customer_id IS NULL THEN 400
                                     ELSE 201 END) AS status_code
    FROM parsed_requests JOIN validate_order_requests USING (request_id)
    LEFT JOIN shop_customers c USING (customer_id)
), added AS (
    SELECT request_id,
           (SELECT coalesce(max(order_id), 0) FROM shop_orders)
               + row_number() OVER (ORDER BY request_id) AS order_id,
           customer_id, texts['product_name'] AS product_name, quantity, amount, order_date,
           received_at AS created_at
    FROM decided
    WHERE status_code = 201
)
SELECT request_id, status_code, added.* EXCLUDE (request_id)
FROM decided LEFT JOIN added USING (request_id)
