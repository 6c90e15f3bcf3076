-- uses: layer_sizes, quality_report
WITH runs AS (
    SELECT unnest([true, false]) AS gate_on, failed
    FROM (SELECT count(*) AS failed FROM quality_report WHERE layer = 'bronze' AND status = 'FAIL')
), gated AS (SELECT *, gate_on AND failed > 0 AS closed FROM runs)
SELECT unnest([true, false]) AS gate_on, stage, 'succeeded' AS outcome, rows_written
FROM (SELECT split(table_name, '.')[1] AS stage, sum(row_count)::BIGINT AS rows_written
      FROM layer_sizes GROUP BY stage)
UNION ALL SELECT gate_on, 'quality', if(closed, 'failed', 'succeeded'), 4 FROM gated
UNION ALL SELECT gate_on, 'audit', if(closed, 'skipped', 'succeeded'), if(closed, 0, 9) FROM gated
UNION ALL SELECT gate_on, 'health', if(closed, 'skipped', 'succeeded'), if(closed, 0, 1) FROM gated
UNION ALL
SELECT gate_on, 'incidents', 'succeeded', (failed > 0)::INT + (failed > 1 AND NOT closed)::INT
FROM gated
