-- reply_top_class_counts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT classes[1] AS top_class, count(*) AS n_rows FROM model_replies GROUP BY 1
