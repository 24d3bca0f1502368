-- split_into_waves: DuckDB SQL over the stored tables, stating what the query returns.
SELECT path, ((('0x' || substr(md5('0:' || path), 1, 8))::BIGINT * 10) // 4294967296)::INTEGER AS wave
FROM image_files
