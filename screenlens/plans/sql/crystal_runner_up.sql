-- crystal_runner_up: DuckDB SQL over the stored tables, stating what the query returns.
SELECT DISTINCT id, classes[1] AS top_class
FROM model_replies
WHERE len(classes) >= 2 AND classes[2] = 'Crystals' AND classes[1] IS NOT NULL AND classes[1] <> 'Crystals'
