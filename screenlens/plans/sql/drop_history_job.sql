WITH settled AS (
  SELECT id, CASE WHEN bool_or(crystal) AND bool_and(crystal) THEN true
                  WHEN NOT bool_or(crystal) THEN false END AS crystal
  FROM verdicts WHERE crystal IS NOT NULL GROUP BY id
), images AS (
  SELECT DISTINCT c.plate, c.well, c.path, c.imaged_at, s.crystal
  FROM captures c LEFT JOIN settled s ON s.id = c.path
  WHERE c.plate IS NOT NULL AND c.well IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plate, well ORDER BY coalesce(crystal AND imaged_at IS NOT NULL, false) DESC, imaged_at, path) AS place
  FROM images
)
SELECT plate, well, count(*) AS n_images, count(crystal) AS n_scored, count(*) FILTER (crystal) AS n_crystals,
  min(imaged_at) AS first_imaged_at, max(imaged_at) AS last_imaged_at,
  max(imaged_at) FILTER (place = 1 AND crystal AND imaged_at IS NOT NULL) AS first_crystal_at,
  max(path) FILTER (place = 1 AND crystal AND imaged_at IS NOT NULL) AS first_crystal_path
FROM ranked GROUP BY plate, well
