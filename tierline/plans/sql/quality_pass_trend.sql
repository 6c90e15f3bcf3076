SELECT timezone('UTC', run_ts)::DATE AS run_date, check_name, count(*) AS results,
       count(*) FILTER (status = 'PASS') AS pass_count, count(*) FILTER (status = 'FAIL') AS fail_count,
       100 * avg((status = 'PASS')::INT) AS pass_rate,
       count(DISTINCT catalog_name) FILTER (status = 'FAIL') AS failing_catalogs,
       sum(failed_records)::BIGINT AS failed_records
FROM check_history
GROUP BY run_date, check_name
