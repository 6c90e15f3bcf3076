-- uses: metric_alerts
SELECT * FROM metric_alerts
