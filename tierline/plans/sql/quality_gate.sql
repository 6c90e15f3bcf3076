-- uses: recorded_runs
SELECT catalog_name, run_ts, blocking_checks != [] AS blocked, blocking_checks, messages,
       dq_pass_rate AS pass_rate
FROM recorded_runs
