-- uses: row_count_anomalies, recorded_runs
WITH anomalies AS (
    SELECT catalog_name, count(*) FILTER (is_anomaly) AS flagged,
           string_agg(printf('%s: count=%d z=%.2f', table_name, latest_count, z_score), '; '
                      ORDER BY table_name) FILTER (is_anomaly) AS details
    FROM row_count_anomalies
    GROUP BY catalog_name
), findings AS (
    SELECT catalog_name, coalesce(dq_pass_rate, 100) AS dq_pass_rate, details,
           coalesce(flagged, 0)::INT AS anomaly_count, coalesce(dq_fail_count, 0) AS dq_fail_count
    FROM anomalies FULL JOIN (FROM recorded_runs WHERE next_run_ts IS NULL) USING (catalog_name)
)
SELECT catalog_name, least(30 * anomaly_count + 20 * dq_fail_count, 100)::DOUBLE AS risk_score,
       CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_level,
       dq_pass_rate, anomaly_count, dq_fail_count,
       if(risk_level = 'LOW', 'Pipeline health is normal. No action required.',
          concat(if(risk_level = 'HIGH', 'Immediate attention required. ', 'Monitor closely. '),
                 'Anomalies: ' || details || '. ',
                 nullif(dq_fail_count, 0) || ' DQ check(s) failing.')) AS recommendation
FROM findings
