-- Consecutive distinct polls of one target more than 20 minutes apart.
WITH p AS (SELECT DISTINCT source, name, collected_at FROM responses),
l AS (SELECT source, name, collected_at,
             lag(collected_at) OVER (PARTITION BY source, name ORDER BY collected_at) AS prev
      FROM p)
SELECT source, name, prev AS gap_start, collected_at AS gap_end,
       (epoch_us(collected_at) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM l WHERE prev IS NOT NULL AND (epoch_us(collected_at) - epoch_us(prev)) / 60000000.0 > 20
