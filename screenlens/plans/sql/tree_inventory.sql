-- tree_inventory: DuckDB SQL over the stored tables, stating what the query returns.
SELECT regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)', 1) AS bucket,
       string_split(path, '/')[-3] AS split, string_split(path, '/')[-2] AS folder,
       count(*) AS n_files, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS n_empty,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified
FROM image_files
GROUP BY ALL
