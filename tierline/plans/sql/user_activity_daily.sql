SELECT username, timezone('UTC', created_at)::DATE AS activity_date, count(*) AS events,
       count(*) FILTER (action = 'LOGIN' AND status_code = 200) AS logins,
       count(*) FILTER (action = 'LOGIN' AND status_code = 401) AS failed_logins,
       count(*) FILTER (action = 'CREATE') AS creates, count(*) FILTER (action = 'UPDATE') AS updates,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM action_log
GROUP BY username, activity_date
