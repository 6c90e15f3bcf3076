WITH landed AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customers_raw
    WHERE customer_id IS NOT NULL
    ORDER BY _ingested_at DESC, name DESC, email DESC, phone DESC, city DESC, created_at DESC
), compared AS (
    SELECT customer_id,
           CASE WHEN l.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           list_where(['name', 'email', 'phone', 'city', 'created_at'],
                      [l.name IS DISTINCT FROM s.name, l.email IS DISTINCT FROM s.email,
                       l.phone IS DISTINCT FROM s.phone, l.city IS DISTINCT FROM s.city,
                       l.created_at IS DISTINCT FROM s.created_at]) AS differing
    FROM landed l FULL JOIN shop_customers s USING (customer_id)
)
SELECT customer_id, change_type, if(change_type = 'update', differing, []) AS changed_columns
FROM compared
WHERE change_type != 'update' OR differing != []
