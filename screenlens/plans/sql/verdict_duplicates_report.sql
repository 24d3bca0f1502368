-- verdict_duplicates_report: DuckDB SQL over the stored tables, stating what the query returns.
WITH t AS (SELECT count(*) AS n_rows FROM verdicts),
     d AS (SELECT count(*) AS n_distinct_rows FROM (SELECT DISTINCT id, crystal FROM verdicts)),
     r AS (SELECT count(*) AS n_repeated_ids
           FROM (SELECT id FROM verdicts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
SELECT n_rows, n_distinct_rows, n_repeated_ids, n_rows - n_distinct_rows AS excess_rows FROM t, d, r
