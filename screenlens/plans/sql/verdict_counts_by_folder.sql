-- verdict_counts_by_folder: DuckDB SQL over the stored tables, stating what the query returns.
WITH img AS (
  SELECT path,
         regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)', 1) AS bucket,
         string_split(path, '/')[-3] AS split, string_split(path, '/')[-2] AS folder
  FROM image_files),
v AS (
  SELECT id, count(*) AS n,
         count(*) FILTER (WHERE crystal) AS t,
         count(*) FILTER (WHERE NOT crystal) AS f,
         count(*) FILTER (WHERE crystal IS NULL) AS z
  FROM verdicts WHERE id IS NOT NULL GROUP BY id)
SELECT bucket, split, folder,
       count(*) AS n_images,
       coalesce(sum(t), 0)::BIGINT AS crystals,
       coalesce(sum(f), 0)::BIGINT AS junk,
       coalesce(sum(z), 0)::BIGINT AS nulls,
       count(*) FILTER (WHERE n IS NULL) AS unscored
FROM img LEFT JOIN v ON v.id = img.path
GROUP BY bucket, split, folder
