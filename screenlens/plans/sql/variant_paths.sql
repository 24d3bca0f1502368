-- variant_paths: DuckDB SQL over the stored tables, stating what the query returns.
WITH v AS (
  SELECT path, k AS variant,
         regexp_replace(path, '\.[^./]*$', '') || '-' || k || '.jpeg' AS out_path
  FROM image_files, range(8) t(k))
SELECT path, variant::INTEGER AS variant, out_path,
       regexp_replace(out_path, '^[A-Za-z][A-Za-z0-9+.-]*://', '') AS object_key
FROM v
