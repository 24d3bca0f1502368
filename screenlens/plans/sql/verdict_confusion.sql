-- verdict_confusion: DuckDB SQL over the stored tables, stating what the query returns.
WITH pairs AS (
  SELECT v.crystal, string_split(f.path, '/')[-3] AS split,
         string_split(f.path, '/')[-2] = 'Crystals' AS label
  FROM verdicts v JOIN image_files f ON v.id = f.path
  WHERE v.crystal IS NOT NULL
    AND string_split(f.path, '/')[-2] IN ('Clear', 'Crystals', 'Other', 'Precipitate'))
SELECT split,
       count(*) FILTER (WHERE label AND crystal) AS tp,
       count(*) FILTER (WHERE NOT label AND crystal) AS fp,
       count(*) FILTER (WHERE label AND NOT crystal) AS fn,
       count(*) FILTER (WHERE NOT label AND NOT crystal) AS tn,
       CASE WHEN count(*) FILTER (WHERE crystal) > 0
            THEN (count(*) FILTER (WHERE label AND crystal)) / (count(*) FILTER (WHERE crystal)) END AS precision,
       CASE WHEN count(*) FILTER (WHERE label) > 0
            THEN (count(*) FILTER (WHERE label AND crystal)) / (count(*) FILTER (WHERE label)) END AS recall
FROM pairs
GROUP BY split
