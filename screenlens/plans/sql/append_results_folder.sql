-- append_results_folder: DuckDB SQL over the stored tables, stating what the query returns.
SELECT id, crystal FROM verdicts
