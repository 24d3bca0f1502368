-- classify_by_path: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path AS id, contains(path, 'Crystal') AS crystal FROM image_files
