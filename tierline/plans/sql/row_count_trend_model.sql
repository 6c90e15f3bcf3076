WITH numbered AS (
    SELECT catalog_name, table_name, row_count AS y,
           row_number() OVER (audits ORDER BY audit_ts) AS x, count(*) OVER audits AS last_x,
           arg_max(row_count, audit_ts) OVER audits AS latest_count
    FROM count_history
    WINDOW audits AS (PARTITION BY catalog_name, table_name)
), fitted AS (
    SELECT *, regr_slope(y, x) OVER audits AS slope, regr_intercept(y, x) OVER audits AS intercept
    FROM numbered
    WHERE x < last_x AND y >= 0
    WINDOW audits AS (PARTITION BY catalog_name, table_name)
)
SELECT catalog_name, table_name, count(*) AS training_runs, latest_count,
       greatest(any_value(intercept + slope * last_x), 1) AS expected_count,
       abs(latest_count - expected_count)
           > 2 * sqrt(sum(pow(y - intercept - slope * x, 2)) / (count(*) - 2)) + 1.5 AS is_anomaly
FROM fitted
GROUP BY catalog_name, table_name, latest_count
HAVING count(*) >= 3
