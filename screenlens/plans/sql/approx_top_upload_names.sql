-- approx_top_upload_names: DuckDB SQL over the stored tables, stating what the query returns.
SELECT filename, count(*)::DOUBLE AS count_estimate
FROM uploads GROUP BY filename
HAVING count(*) >= 0.01 * (SELECT count(*) FROM uploads)
