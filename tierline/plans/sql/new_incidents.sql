-- uses: health_prediction, recorded_runs
-- What incident logging raises, apart from the ids.
SELECT catalog_name, if(h.dq_fail_count > 1, 'CRITICAL', 'HIGH') AS severity, 'DataQuality' AS source,
       h.dq_fail_count || ' data quality check(s) failed' AS title,
       array_to_string(messages, '; ') AS detail, 'OPEN' AS status, risk_score::INT AS risk_score,
       h.dq_fail_count
FROM health_prediction h JOIN recorded_runs USING (catalog_name)
WHERE next_run_ts IS NULL AND h.dq_fail_count > 0
UNION ALL
SELECT catalog_name, risk_level, 'PredictiveMaintenance',
       'Pipeline health risk score ' || if(risk_level = 'HIGH', 'is ', 'elevated: ')
           || risk_score::INT || '/100',
       'Risk level: ' || risk_level || '. ' || if(
           risk_level = 'MEDIUM', 'Monitor closely.',
           'Anomalies or DQ degradation detected. Review gold.pipeline_health_predictions for details.'),
       'OPEN', risk_score::INT, dq_fail_count
FROM health_prediction
WHERE risk_level != 'LOW'
