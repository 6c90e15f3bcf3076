SELECT catalog_name, run_ts, (count(*) FILTER (status = 'FAIL'))::INT AS dq_fail_count,
       100 * avg((status = 'PASS')::INT) AS dq_pass_rate,
       coalesce(list(check_name ORDER BY check_name)
                FILTER (status = 'FAIL' AND severity = 'critical'), []) AS blocking_checks,
       coalesce(list(check_name || ' failed (' || failed_records || ' records)' ORDER BY check_name)
                FILTER (status = 'FAIL'), []) AS messages,
       lead(run_ts) OVER (PARTITION BY catalog_name ORDER BY run_ts) AS next_run_ts
FROM check_history
GROUP BY catalog_name, run_ts
