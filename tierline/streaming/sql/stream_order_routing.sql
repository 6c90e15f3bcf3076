-- uses: standard_order_versions, clean_customers
SELECT timezone('UTC', o._ingested_at)::DATE AS ingest_date,
       coalesce(flaw, if(c.customer_id IS NULL, 'customer_id_not_found', 'valid')) AS outcome,
       count(*) AS row_count, coalesce(sum(amount), 0) AS amount
FROM standard_order_versions o LEFT JOIN clean_customers c USING (customer_id)
GROUP BY ingest_date, outcome
