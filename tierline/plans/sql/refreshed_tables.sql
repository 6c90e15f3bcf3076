-- The rows that a refresh stores: night 1 from the rows created before the cutoff, night 2 from all.
WITH nights(night, cutoff) AS (VALUES (1, TIMESTAMPTZ '2025-06-01 00:00:00+00'), (2, 'infinity')),
c AS (
    SELECT night, customer_id, coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city,
           regexp_full_match(coalesce(lower(trim(email, ' ')), ''),
                             '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\r?\n?') AS valid
    FROM nights JOIN shop_customers ON created_at < cutoff
), o AS (
    SELECT night, customer_id, city, order_date, amount,
           amount > 0 AND quantity > 0 AND coalesce(c.valid, false) AS valid
    FROM nights JOIN shop_orders ON created_at < cutoff LEFT JOIN c USING (night, customer_id)
), stored_rows AS (
    SELECT night, 'bronze.orders_raw' AS table_name, amount FROM o
    UNION ALL SELECT night, 'bronze.customers_raw', NULL FROM c
    UNION ALL SELECT night, if(valid, 'silver.orders', 'silver.orders_quarantine'), amount FROM o
    UNION ALL SELECT night, if(valid, 'silver.customers', 'silver.customers_quarantine'), NULL FROM c
    UNION ALL
    SELECT night, 'gold.customer_sales', sum(amount) FROM o WHERE valid GROUP BY night, customer_id
    UNION ALL
    SELECT night, 'gold.city_revenue', sum(amount) FROM o WHERE valid GROUP BY night, city
    UNION ALL
    SELECT night, 'gold.daily_revenue', sum(amount) FROM o WHERE valid GROUP BY night, order_date
), expected AS (
    SELECT night, unnest([
        'bronze.customers_raw', 'bronze.orders_raw', 'silver.customers',
        'silver.customers_quarantine', 'silver.orders', 'silver.orders_quarantine',
        'gold.customer_sales', 'gold.city_revenue', 'gold.daily_revenue']) AS table_name
    FROM nights
)
SELECT night, table_name, count(stored_rows.night) AS row_count,
       if(table_name LIKE '%.customers%', NULL, coalesce(sum(amount), 0)) AS revenue
FROM expected LEFT JOIN stored_rows USING (night, table_name)
GROUP BY night, table_name
