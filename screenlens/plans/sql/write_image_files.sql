-- write_image_files: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path, length, md5(content) AS content_md5 FROM image_files
