-- Every landed order row, with what is wrong with it in itself. The least age wins.
SELECT * REPLACE (trim(r.product_name, ' ') AS product_name),
       row_number() OVER (
           ORDER BY _ingested_at DESC, customer_id DESC, r.product_name DESC, quantity DESC,
                    amount DESC, order_date DESC, created_at DESC, _source_system DESC
       ) AS age,
       CASE WHEN coalesce(amount, 0) <= 0 THEN 'amount_not_positive'
            WHEN coalesce(quantity, 0) <= 0 THEN 'quantity_not_positive' END AS flaw
FROM orders_raw r
