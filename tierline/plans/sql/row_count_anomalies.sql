-- uses: count_statistics_as_of
SELECT * FROM count_statistics_as_of
QUALIFY latest_ts = max(latest_ts) OVER (PARTITION BY catalog_name, table_name)
