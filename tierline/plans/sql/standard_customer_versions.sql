-- Every landed customer row, standardized and judged. Among a key's rows, the least age wins.
WITH standardized AS (
    SELECT customer_id,
           array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(r.name, ' ')), ' ')], ' ')
               AS name,
           lower(trim(r.email, ' ')) AS email,
           regexp_replace(r.phone, '[^0-9]', '', 'g') AS phone,
           array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(r.city, ' ')), ' ')], ' ')
               AS city,
           created_at, _ingested_at, _source_system,
           row_number() OVER (
               ORDER BY _ingested_at DESC, r.name DESC, r.email DESC, r.phone DESC, r.city DESC,
                        created_at DESC, _source_system DESC
           ) AS age
    FROM customers_raw r
)
SELECT *,
       CASE WHEN email IS NULL THEN 'email_null'
            WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\r?\n?')
                THEN 'email_invalid_format'
            WHEN customer_id IS NULL THEN 'customer_id_null'
            ELSE 'valid' END AS outcome
FROM standardized
