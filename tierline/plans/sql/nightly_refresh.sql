-- uses: refreshed_tables
SELECT table_name, row_count, revenue FROM refreshed_tables WHERE night = 2
UNION ALL
VALUES ('gold.data_quality_report', 4, NULL), ('gold.audit_log', 9, NULL),
       ('gold.pipeline_health_predictions', 1, NULL), ('gold.incidents', 0, NULL)
