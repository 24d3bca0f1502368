-- top_class_verdict: DuckDB SQL over the stored tables, stating what the query returns.
SELECT id, classes[1] = 'Crystals' AS crystal FROM model_replies
