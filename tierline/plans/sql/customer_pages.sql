SELECT row_offset // 100 AS page_no, *
FROM (SELECT row_number() OVER (ORDER BY customer_id) - 1 AS row_offset, * FROM shop_customers)
