-- uses: reviewed_accesses
WITH replayed AS (
    SELECT *, allowed AND (layer = 'gold' OR list_has_any(member_of, ['admins', 'data_engineers']))
                  AS still_allowed
    FROM reviewed_accesses
)
SELECT username, layer, count(*) AS attempts, count(*) FILTER (allowed) AS allowed_before,
       count(*) FILTER (still_allowed) AS allowed_after,
       max(accessed_at) FILTER (allowed AND NOT still_allowed) AS last_lost_at
FROM replayed
GROUP BY username, layer
