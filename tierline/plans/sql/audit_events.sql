-- uses: parsed_requests, insert_customers, insert_orders, accepted_patches
WITH logged AS (
    SELECT request_id, 'LOGIN' AS action, coalesce(refusal, 200) AS status_code,
           if(refusal IS NULL, 'successful login', 'failed login') AS detail
    FROM parsed_requests WHERE resource = 'auth'
    UNION ALL
    SELECT request_id, 'CREATE', 201, 'customer_id=' || customer_id
    FROM insert_customers WHERE status_code = 201
    UNION ALL
    SELECT request_id, 'CREATE', 201, 'order_id=' || order_id FROM insert_orders WHERE status_code = 201
    UNION ALL
    SELECT request_id, 'UPDATE', 200, 'customer_id=' || customer_id FROM accepted_patches
)
SELECT (SELECT coalesce(max(id), 0) FROM action_log) + row_number() OVER (ORDER BY request_id) AS id,
       request_id, username, if(status_code = 401, NULL, role) AS role, action, resource, detail,
       status_code, received_at AS created_at
FROM logged JOIN parsed_requests USING (request_id)
