-- stream_verdict_counts: DuckDB SQL over the stored tables, stating what the query returns.
SELECT count(*) FILTER (WHERE crystal) AS crystals,
       count(*) FILTER (WHERE NOT crystal) AS junk
FROM verdicts
