SELECT * FROM orders_raw ANTI JOIN customers_raw USING (customer_id)
