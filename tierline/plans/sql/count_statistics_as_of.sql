-- Each audited count against those up to it. The anomaly test is z > 2, squared into whole numbers.
WITH sums AS (
    SELECT catalog_name, table_name, audit_ts, row_count, count(*) OVER so_far AS n,
           sum(row_count) OVER so_far AS total,
           sum(row_count::HUGEINT * row_count) OVER so_far AS squares
    FROM count_history
    WINDOW so_far AS (PARTITION BY catalog_name, table_name ORDER BY audit_ts)
), spreads AS (
    SELECT *, n * row_count - total AS gap, n * squares - total * total AS scatter FROM sums
)
SELECT catalog_name, table_name, n AS run_count, total / n AS mean_count,
       sqrt(scatter / nullif(n * (n - 1), 0)) AS std_count, audit_ts AS latest_ts,
       row_count AS latest_count, if(std_count > 0, abs(gap) / n / std_count, 0) AS z_score,
       gap * gap * (n - 1) > 4 * n * scatter AS is_anomaly
FROM spreads
