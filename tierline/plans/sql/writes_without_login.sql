SELECT w.id, w.username, w.action, w.resource, w.created_at, l.created_at AS last_login_at
FROM (FROM action_log WHERE action IN ('CREATE', 'UPDATE')) w
ASOF LEFT JOIN (FROM action_log WHERE action = 'LOGIN' AND status_code = 200) l
    ON l.username = w.username AND l.created_at <= w.created_at
WHERE l.created_at IS NULL OR l.created_at < w.created_at - INTERVAL 480 MINUTE
