SELECT DISTINCT request_id, role,
       CASE WHEN resource = 'auth' THEN if(id IS NOT NULL AND password_ok, 200, 401)
            WHEN id IS NULL THEN 401
            WHEN resource = 'audit' AND role != 'admin' THEN 403
            WHEN method != 'GET' AND role NOT IN ('admin', 'data_engineer') THEN 403
            ELSE 200 END AS status_code
FROM api_requests LEFT JOIN app_users USING (username)
