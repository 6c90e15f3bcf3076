-- uses: count_statistics_as_of, recorded_runs
WITH audits AS (
    SELECT a.catalog_name, a.audit_ts, (count(*) FILTER (is_anomaly))::INT AS anomaly_count
    FROM (SELECT DISTINCT catalog_name, audit_ts FROM count_history) a
    JOIN (SELECT DISTINCT catalog_name, table_name FROM count_history) t USING (catalog_name)
    ASOF JOIN count_statistics_as_of s
        ON s.catalog_name = a.catalog_name AND s.table_name = t.table_name AND s.latest_ts <= a.audit_ts
    GROUP BY ALL
), findings AS (
    SELECT a.*, coalesce(dq_fail_count, 0) AS dq_fail_count, coalesce(dq_pass_rate, 100) AS dq_pass_rate
    FROM audits a
    ASOF LEFT JOIN recorded_runs r ON r.catalog_name = a.catalog_name AND r.run_ts <= a.audit_ts
)
SELECT *, least(30 * anomaly_count + 20 * dq_fail_count, 100)::DOUBLE AS risk_score,
       CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_level
FROM findings
