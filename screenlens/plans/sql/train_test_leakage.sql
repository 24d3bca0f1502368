-- train_test_leakage: DuckDB SQL over the stored tables, stating what the query returns.
SELECT md5(content) AS content_md5,
       count(*) FILTER (WHERE string_split(path, '/')[-3] = 'train-jpg') AS n_train,
       count(*) FILTER (WHERE string_split(path, '/')[-3] = 'test-jpg') AS n_test,
       list_sort(list(path)) AS paths
FROM image_files
WHERE length > 0 AND string_split(path, '/')[-3] IN ('train-jpg', 'test-jpg')
GROUP BY content
HAVING count(*) FILTER (WHERE string_split(path, '/')[-3] = 'train-jpg') > 0 AND count(*) FILTER (WHERE string_split(path, '/')[-3] = 'test-jpg') > 0
