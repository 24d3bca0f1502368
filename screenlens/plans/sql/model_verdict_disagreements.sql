-- model_verdict_disagreements: DuckDB SQL over the stored tables, stating what the query returns.
WITH m AS (
  SELECT DISTINCT id, classes[1] = 'Crystals' AS model_crystal FROM model_replies WHERE classes[1] IS NOT NULL),
s AS (
  SELECT id, count(*) AS n_rows,
         CASE WHEN count(*) FILTER (WHERE crystal) > 0 AND count(*) FILTER (WHERE NOT crystal) = 0 THEN true
              WHEN count(*) FILTER (WHERE NOT crystal) > 0 AND count(*) FILTER (WHERE crystal) = 0 THEN false
         END AS stored_crystal
  FROM verdicts WHERE id IS NOT NULL GROUP BY id)
SELECT m.id, s.stored_crystal, m.model_crystal, s.n_rows
FROM m JOIN s USING (id)
WHERE s.stored_crystal IS NOT NULL AND s.stored_crystal <> m.model_crystal
