-- decode_uploads: DuckDB SQL over the stored tables, stating what the query returns.
WITH d AS (
  SELECT filename, contents, last_modified,
         CASE WHEN starts_with(contents, 'data:') THEN split_part(substr(contents, 6), ';', 1) END AS mime,
         string_split(contents, ',')[-1] AS payload
  FROM uploads),
b AS (
  SELECT *, CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0
                 THEN from_base64(payload) END AS bytes
  FROM d)
SELECT filename, mime, octet_length(bytes)::INTEGER AS n_bytes, md5(bytes) AS bytes_md5 FROM b
