-- uses: parsed_requests
WITH typed AS (
    SELECT *,
           try_cast(regexp_extract(texts['quantity'], '^([0-9]+)(\.0+)?$', 1) AS INT) AS units,
           try_cast(regexp_extract(texts['amount'], '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)) AS total,
           try_cast(regexp_extract(texts['order_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM parsed_requests
    WHERE resource = 'orders' AND method = 'POST'
), tested AS (
    SELECT *, [customer_id IS NOT NULL,
               types['product_name'] = 'VARCHAR' AND length(texts['product_name']) BETWEEN 1 AND 200,
               units > 0, total > 0, day IS NOT NULL] AS passed
    FROM typed
)
SELECT request_id,
       if(document IS NULL, ['body'],
          list_where(['customer_id', 'product_name', 'quantity', 'amount', 'order_date'],
                     [ok IS NOT TRUE FOR ok IN passed])) AS violations,
       violations = [] AS is_valid, if(is_valid, units, NULL) AS quantity,
       if(is_valid, total, NULL) AS amount, if(is_valid, day, NULL) AS order_date
FROM tested
