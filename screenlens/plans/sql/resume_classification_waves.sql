-- resume_classification_waves: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path AS id, contains(path, 'Crystal') AS crystal,
       ((('0x' || substr(md5('0:' || path), 1, 8))::BIGINT * 10) // 4294967296)::INTEGER AS wave
FROM image_files WHERE length > 0 AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]') AND regexp_full_match(path, '^s3a://[^/]+/[^/]*-jpg/[^/]+/[^/]*\.jpeg$')
