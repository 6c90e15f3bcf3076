-- uses: recorded_runs, health_backfill
WITH scored AS (
    SELECT r.catalog_name, run_ts, risk_level, coalesce(risk_score, 0)::INT AS risk_score,
           r.dq_fail_count, audit_ts AS predicted_at
    FROM recorded_runs r
    ASOF LEFT JOIN health_backfill h
        ON h.catalog_name = r.catalog_name AND h.audit_ts < coalesce(r.next_run_ts, 'infinity')
)
SELECT catalog_name, run_ts, 'DataQuality' AS source,
       if(dq_fail_count > 1, 'CRITICAL', 'HIGH') AS severity, risk_score, dq_fail_count, predicted_at
FROM scored
WHERE dq_fail_count > 0
UNION ALL
SELECT catalog_name, run_ts, 'PredictiveMaintenance', risk_level, risk_score, dq_fail_count,
       predicted_at
FROM scored
WHERE risk_level != 'LOW'
