-- unclassified_images: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path, length
FROM image_files f
WHERE length > 0 AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]')
  AND NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.id = f.path)
