-- uses: parsed_requests
WITH tested AS (
    SELECT request_id, document, [
        method = 'PUT' AND types['name'] IS NULL
            OR types['name'] = 'VARCHAR' AND length(texts['name']) BETWEEN 1 AND 200,
        method = 'PUT' AND types['email'] IS NULL
            OR types['email'] = 'VARCHAR' AND length(texts['email']) <= 255
            AND regexp_full_match(texts['email'], '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        texts['phone'] IS NULL OR types['phone'] = 'VARCHAR' AND length(texts['phone']) <= 30,
        texts['city'] IS NULL OR types['city'] = 'VARCHAR' AND length(texts['city']) <= 120
    ] AS passed
    FROM parsed_requests
    WHERE resource = 'customers' AND method IN ('POST', 'PUT')
)
SELECT request_id,
       if(document IS NULL, ['body'],
          list_where(['name', 'email', 'phone', 'city'], [ok IS NOT TRUE FOR ok IN passed]))
           AS violations,
       violations = [] AS is_valid
FROM tested
