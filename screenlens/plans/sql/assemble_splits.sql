-- assemble_splits: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path, replace(string_split(path, '/')[-3], '-jpg', '') AS split, CASE WHEN string_split(path, '/')[-2] = 'Crystals' THEN 1 ELSE 0 END AS label
FROM image_files
WHERE string_split(path, '/')[-3] IN ('train-jpg', 'test-jpg') AND string_split(path, '/')[-2] IN ('Clear', 'Crystals', 'Other', 'Precipitate')
