WITH results AS (
    SELECT *, count(*) FILTER (status != 'FAIL') OVER runs AS streak, lead(run_ts) OVER runs AS next_ts
    FROM check_history
    WINDOW runs AS (PARTITION BY catalog_name, check_name ORDER BY run_ts)
)
SELECT catalog_name, check_name, min(run_ts) AS first_failed_at, max(run_ts) AS last_failed_at,
       count(*) AS failed_runs, max(failed_records) AS peak_failed_records,
       arg_max_null(next_ts, run_ts) AS recovered_at
FROM results
WHERE status = 'FAIL'
GROUP BY catalog_name, check_name, streak
