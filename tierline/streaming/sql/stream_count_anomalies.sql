-- uses: row_count_anomalies
SELECT * FROM row_count_anomalies
