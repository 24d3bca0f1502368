-- sync_status_by_folder: DuckDB SQL over the stored tables, stating what the query returns.
WITH src AS (
  SELECT path, length, modification_time, regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1) AS rel
  FROM image_files WHERE length > 0 AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]')),
dst AS (SELECT regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1) AS rel, length AS dl, modification_time AS dm FROM store_objects),
st AS (
  SELECT src.*, CASE WHEN dl IS NULL THEN 'missing' WHEN dl <> length THEN 'size'
                     WHEN dm < modification_time THEN 'newer' ELSE 'in_sync' END AS status
  FROM src LEFT JOIN dst USING (rel))
SELECT string_split(path, '/')[-3] AS split, string_split(path, '/')[-2] AS folder,
       count(*) FILTER (WHERE status = 'in_sync') AS in_sync,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'size') AS size,
       count(*) FILTER (WHERE status = 'newer') AS newer
FROM st GROUP BY ALL
