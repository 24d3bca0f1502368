-- export_labels_job: DuckDB SQL over the stored tables, stating what the query returns.
WITH t AS (SELECT regexp_replace(image_id, '^\s+|\s+$', '', 'g') AS i, label_text FROM label_records)
SELECT CASE WHEN regexp_full_match(i, '[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(i, '^([0-9]+)', 1) AS INTEGER) END AS id,
       coalesce(label_text = 'Crystals', false) AS crystal
FROM t
