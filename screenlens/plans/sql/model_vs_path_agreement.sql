-- model_vs_path_agreement: DuckDB SQL over the stored tables, stating what the query returns.
WITH r AS (SELECT DISTINCT id, classes FROM model_replies)
SELECT classes[1] = 'Crystals' AS model_crystal, contains(id, 'Crystal') AS path_crystal, count(*) AS n_ids
FROM r GROUP BY 1, 2
