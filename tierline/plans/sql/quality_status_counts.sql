-- uses: quality_listing
SELECT status, count(*) AS checks, count(DISTINCT catalog_name) AS catalogs
FROM quality_listing
GROUP BY status
