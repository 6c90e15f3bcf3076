WITH slid AS (
    SELECT *, to_timestamp(300 * (floor(epoch(created_at) / 300) - unnest([0, 1, 2]))) AS window_start
    FROM action_log
    WHERE action = 'LOGIN' AND status_code = 401
)
SELECT username, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS failures,
       max(created_at) AS last_failure_at
FROM slid
GROUP BY username, window_start
HAVING count(*) > 5
