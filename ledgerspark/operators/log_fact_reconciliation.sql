-- log_fact_reconciliation: DuckDB statement of the report over tables registered under their names.
WITH l AS (SELECT source_file, sum(rows_clean) AS logged FROM load_history WHERE status = 'SUCCESS' GROUP BY source_file),
f AS (SELECT source_file, count(*) AS n FROM sales_fact GROUP BY source_file)
SELECT coalesce(f.source_file, l.source_file) AS source_file, CAST(coalesce(logged, 0) AS BIGINT) AS logged_clean,
  CAST(coalesce(n, 0) AS BIGINT) AS fact_rows, CAST(coalesce(n, 0) - coalesce(logged, 0) AS BIGINT) AS difference,
  coalesce(n, 0) = coalesce(logged, 0) AS matches
FROM f FULL OUTER JOIN l ON f.source_file = l.source_file
