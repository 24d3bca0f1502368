-- orphan_verdicts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT id, count(*) AS n_rows, regexp_full_match(id, '[0-9]+') AS is_numeric
FROM verdicts v
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM image_files f WHERE f.path = v.id)
GROUP BY id
