WITH settled AS (
  SELECT id, CASE WHEN bool_or(crystal) AND bool_and(crystal) THEN true
                  WHEN NOT bool_or(crystal) THEN false END AS crystal
  FROM verdicts WHERE crystal IS NOT NULL GROUP BY id
), drops AS (
  SELECT c.plate, c.well, count(s.crystal) > 0 AS scored, coalesce(bool_or(s.crystal), false) AS hit
  FROM captures c LEFT JOIN settled s ON s.id = c.path
  WHERE c.plate IS NOT NULL AND c.well IS NOT NULL GROUP BY c.plate, c.well
)
SELECT plate, count(*) AS n_drops, count(*) FILTER (scored) AS n_scored, count(*) FILTER (hit) AS n_hits,
  count(*) FILTER (hit) / nullif(count(*) FILTER (scored), 0) AS hit_rate
FROM drops GROUP BY plate
