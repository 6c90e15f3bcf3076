WITH logged AS (
    SELECT try_cast(detail[10:] AS BIGINT) AS order_id, count(*) AS entries, min(id) AS first_event_id
    FROM action_log
    WHERE action = 'CREATE' AND resource = 'orders'
      AND regexp_full_match(detail, 'order_id=[0-9]{1,18}')
    GROUP BY order_id
), findings AS (
    SELECT order_id,
           CASE WHEN shop_orders.order_id IS NULL THEN 'unknown_order'
                WHEN entries > 1 THEN 'logged_repeatedly'
                WHEN entries IS NULL AND created_at >= (SELECT min(created_at) FROM action_log)
                    THEN 'not_logged' END AS finding,
           coalesce(entries, 0) AS event_count, first_event_id
    FROM logged FULL JOIN shop_orders USING (order_id)
)
SELECT * FROM findings WHERE finding IS NOT NULL
