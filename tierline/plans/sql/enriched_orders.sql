-- uses: clean_orders, clean_customers
SELECT order_id, customer_id, name, city, product_name, quantity, amount, order_date
FROM clean_orders JOIN clean_customers USING (customer_id)
