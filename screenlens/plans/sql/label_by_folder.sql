-- label_by_folder: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path, string_split(path, '/')[-2] AS label_text, CASE WHEN string_split(path, '/')[-2] = 'Crystals' THEN 1 ELSE 0 END AS label
FROM image_files
WHERE string_split(path, '/')[-2] IN ('Clear', 'Crystals', 'Other', 'Precipitate')
