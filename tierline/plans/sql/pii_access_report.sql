-- uses: reviewed_accesses
WITH reads AS (
    SELECT username, lower(a.table_name) AS table_name, accessed_at, allowed,
           lower(a.table_name) = 'silver.customers'
               AND NOT list_has_any(member_of, ['admins', 'data_engineers']) AS masked
    FROM reviewed_accesses a
    WHERE upper(privilege) = 'SELECT'
)
SELECT username, table_name, count(*) FILTER (allowed AND NOT masked) AS clear_reads,
       count(*) FILTER (allowed AND masked) AS masked_reads,
       count(*) FILTER (NOT allowed) AS denied_reads,
       min(accessed_at) AS first_at, max(accessed_at) AS last_at
FROM reads
WHERE table_name IN ('bronze.customers_raw', 'silver.customers', 'silver.customers_quarantine')
GROUP BY username, table_name
