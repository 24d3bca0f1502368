-- settle_verdicts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE crystal) AS n_true,
       count(*) FILTER (WHERE NOT crystal) AS n_false,
       CASE WHEN count(*) FILTER (WHERE crystal) > 0 AND count(*) FILTER (WHERE NOT crystal) = 0 THEN true
            WHEN count(*) FILTER (WHERE NOT crystal) > 0 AND count(*) FILTER (WHERE crystal) = 0 THEN false
       END AS crystal
FROM verdicts
WHERE id IS NOT NULL
GROUP BY id
