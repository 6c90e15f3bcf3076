SELECT catalog_name,
       (row_number() OVER (PARTITION BY catalog_name ORDER BY detected_at DESC, incident_id))::INT
           AS position,
       incident_id, detected_at, severity, source, title, status
FROM incident_log
WHERE status = 'OPEN'
QUALIFY position <= 10
