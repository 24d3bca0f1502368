-- tree_crystal_counts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT count(*) FILTER (WHERE contains(path, 'Crystal')) AS crystals,
       count(*) FILTER (WHERE NOT contains(path, 'Crystal')) AS junk
FROM image_files WHERE length > 0 AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]') AND regexp_full_match(path, '^s3a://[^/]+/[^/]*-jpg/[^/]+/[^/]*\.jpeg$')
