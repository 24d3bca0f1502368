WITH settled AS (
  SELECT id, bool_or(crystal) AS crystal FROM verdicts WHERE crystal IS NOT NULL
  GROUP BY id HAVING bool_or(crystal) = bool_and(crystal)
), images AS (
  SELECT DISTINCT c.plate, c.well, c.path, c.imaged_at, s.crystal
  FROM captures c JOIN settled s ON s.id = c.path
  WHERE c.plate IS NOT NULL AND c.well IS NOT NULL AND c.imaged_at IS NOT NULL
), choices AS (
  SELECT DISTINCT plate, well, imaged_at AS onset_at FROM images
  UNION ALL SELECT DISTINCT plate, well, NULL FROM images
), judged AS (
  SELECT c.plate, c.well, count(*) AS n_scored, c.onset_at,
    count(*) FILTER (i.crystal <> (c.onset_at IS NOT NULL AND i.imaged_at >= c.onset_at)) AS n_contradictions
  FROM choices c JOIN images i ON i.plate = c.plate AND i.well = c.well
  GROUP BY c.plate, c.well, c.onset_at
)
SELECT plate, well, n_scored, onset_at, n_contradictions FROM judged
QUALIFY row_number() OVER (PARTITION BY plate, well ORDER BY n_contradictions, onset_at IS NOT NULL, onset_at DESC) = 1
