-- uses: metric_alerts
WITH marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY catalog_name, metric ORDER BY window_start)
              IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS opens
    FROM metric_alerts
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY catalog_name, metric ORDER BY window_start) AS episode
    FROM marked
)
SELECT catalog_name, metric, min(window_start) AS started_at, max(window_end) AS ended_at,
       count(*) AS window_count, if(metric = 'Availability', min(observed), max(observed)) AS worst,
       severity
FROM numbered
GROUP BY catalog_name, metric, severity, episode
