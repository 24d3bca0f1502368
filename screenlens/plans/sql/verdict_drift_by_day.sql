-- verdict_drift_by_day: DuckDB SQL over the stored tables, stating what the query returns.
WITH v AS (
  SELECT id, count(*) FILTER (WHERE crystal) AS t, count(*) FILTER (WHERE NOT crystal) AS f
  FROM verdicts WHERE id IS NOT NULL GROUP BY id),
d AS (
  SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day, t, f
  FROM image_files LEFT JOIN v ON v.id = image_files.path)
SELECT day, count(*) AS n_images,
       count(*) FILTER (WHERE t + f > 0) AS n_scored,
       coalesce(sum(t), 0)::BIGINT AS crystal_rows,
       coalesce(sum(f), 0)::BIGINT AS junk_rows,
       CASE WHEN coalesce(sum(t), 0) + coalesce(sum(f), 0) > 0
            THEN coalesce(sum(t), 0) / (coalesce(sum(t), 0) + coalesce(sum(f), 0)) END AS crystal_share
FROM d GROUP BY day
