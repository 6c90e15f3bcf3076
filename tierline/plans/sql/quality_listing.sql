SELECT catalog_name,
       (row_number() OVER (PARTITION BY catalog_name ORDER BY status DESC, check_name))::INT
           AS position,
       check_name, entity, status, failed_records, severity, run_ts,
       count(*) OVER (PARTITION BY catalog_name, status) AS status_count
FROM (FROM check_history QUALIFY run_ts = max(run_ts) OVER (PARTITION BY catalog_name))
