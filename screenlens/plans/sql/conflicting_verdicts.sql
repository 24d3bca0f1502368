-- conflicting_verdicts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT id,
       count(*) FILTER (WHERE crystal) AS n_true,
       count(*) FILTER (WHERE NOT crystal) AS n_false
FROM verdicts
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) FILTER (WHERE crystal) > 0 AND count(*) FILTER (WHERE NOT crystal) > 0
