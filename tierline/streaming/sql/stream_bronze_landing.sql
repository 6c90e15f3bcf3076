SELECT *, 'azure_sql' AS _source_system FROM shop_orders
