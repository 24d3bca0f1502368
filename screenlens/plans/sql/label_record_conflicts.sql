-- label_record_conflicts: DuckDB SQL over the stored tables, stating what the query returns.
WITH t AS (SELECT regexp_replace(image_id, '^\s+|\s+$', '', 'g') AS image_id, label_text FROM label_records)
SELECT image_id, list_sort(list_distinct(list(label_text))) AS labels, count(*) AS n_rows
FROM t GROUP BY image_id
HAVING count(DISTINCT label_text) >= 2
