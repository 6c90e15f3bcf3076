WITH slid AS (
    SELECT *, to_timestamp(300 * (floor(epoch(ts) / 300) - unnest([0, 1, 2]))) AS window_start
    FROM metric_samples
    WHERE ts IS NOT NULL AND value IS NOT NULL
)
SELECT catalog_name, metric, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       if(metric = 'connection_failed', sum(value)::DOUBLE, sum(value)::DOUBLE / count(*)) AS observed,
       if(metric = 'dtu_consumption_percent', 2, 1) AS severity
FROM slid
GROUP BY catalog_name, metric, window_start
HAVING CASE metric WHEN 'dtu_consumption_percent' THEN sum(value - 80) > 0
                   WHEN 'connection_failed' THEN sum(value) > 5
                   WHEN 'Availability' THEN sum(value - 99) < 0 END
