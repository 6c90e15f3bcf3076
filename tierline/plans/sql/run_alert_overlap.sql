-- uses: recorded_runs, metric_alerts
SELECT catalog_name, run_ts, metric, count(*)::INT AS alert_windows, severity, dq_fail_count
FROM recorded_runs JOIN metric_alerts USING (catalog_name)
WHERE window_start <= run_ts AND run_ts < window_end
GROUP BY ALL
