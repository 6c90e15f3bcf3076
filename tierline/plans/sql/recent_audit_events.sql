SELECT (row_number() OVER (ORDER BY id DESC))::INT AS position, *
FROM action_log
QUALIFY position <= 200
