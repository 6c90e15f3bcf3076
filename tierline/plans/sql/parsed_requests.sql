-- uses: authorize_requests
-- Each distinct request, with maps from its body's fields to their JSON types and their text.
WITH bodies AS (
    SELECT DISTINCT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS document
    FROM api_requests
), fields AS (
    SELECT request_id, key, arg_max(type, id) AS type, arg_max_null(value ->> '$', id) AS text
    FROM bodies, json_each(document)
    GROUP BY request_id, key
), maps AS (
    SELECT request_id, map_from_entries(list((key, type))) AS types,
           map_from_entries(list((key, text))) AS texts
    FROM fields
    GROUP BY request_id
)
SELECT * EXCLUDE (status_code), nullif(status_code, 200) AS refusal
FROM bodies LEFT JOIN maps USING (request_id) JOIN authorize_requests USING (request_id)
