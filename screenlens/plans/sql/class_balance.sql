-- class_balance: DuckDB SQL over the stored tables, stating what the query returns.
WITH l AS (
  SELECT replace(string_split(path, '/')[-3], '-jpg', '') AS split, string_split(path, '/')[-2] AS c
  FROM image_files
  WHERE string_split(path, '/')[-3] IN ('train-jpg', 'test-jpg') AND string_split(path, '/')[-2] IN ('Clear', 'Crystals', 'Other', 'Precipitate'))
SELECT split,
       count(*) FILTER (WHERE c = 'Clear') AS n_clear,
       count(*) FILTER (WHERE c = 'Crystals') AS n_crystals,
       count(*) FILTER (WHERE c = 'Other') AS n_other,
       count(*) FILTER (WHERE c = 'Precipitate') AS n_precipitate,
       (count(*) FILTER (WHERE c = 'Crystals')) / count(*) AS positive_share,
       greatest((count(*) FILTER (WHERE c = 'Crystals')) / count(*),
                1 - (count(*) FILTER (WHERE c = 'Crystals')) / count(*)) AS majority_share
FROM l GROUP BY split
