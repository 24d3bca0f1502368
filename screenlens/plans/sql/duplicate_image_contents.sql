-- duplicate_image_contents: DuckDB SQL over the stored tables, stating what the query returns.
SELECT md5(content) AS content_md5, count(*) AS n_paths,
       list_sort(list_distinct(list(string_split(path, '/')[-2]))) AS folders,
       list_contains(list_distinct(list(string_split(path, '/')[-2])), 'Crystals') AND len(list_distinct(list(string_split(path, '/')[-2]))) > 1 AS conflicting
FROM image_files
WHERE length > 0
GROUP BY content
HAVING count(*) >= 2
