-- mirror_orphans: DuckDB SQL over the stored tables, stating what the query returns.
SELECT s.path, s.length, s.modification_time
FROM store_objects s
WHERE NOT EXISTS (SELECT 1 FROM image_files f WHERE regexp_extract(f.path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1) = regexp_extract(s.path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1))
