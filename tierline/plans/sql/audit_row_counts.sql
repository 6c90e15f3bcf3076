-- uses: layer_sizes
SELECT 1 AS audit_no, table_name, if(table_name LIKE 'gold.%', -1, row_count) AS row_count
FROM layer_sizes
UNION ALL
SELECT 2, table_name, row_count FROM layer_sizes
