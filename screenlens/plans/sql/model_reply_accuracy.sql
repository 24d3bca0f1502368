-- model_reply_accuracy: DuckDB SQL over the stored tables, stating what the query returns.
WITH r AS (SELECT DISTINCT id, classes FROM model_replies),
s AS (
  SELECT string_split(id, '/')[-3] AS split, classes[1] = 'Crystals' AS verdict,
         string_split(id, '/')[-2] = 'Crystals' AS label
  FROM r
  WHERE classes[1] IS NOT NULL AND string_split(id, '/')[-2] IN ('Clear', 'Crystals', 'Other', 'Precipitate'))
SELECT split, count(*) AS n, avg(CASE WHEN verdict = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY split
