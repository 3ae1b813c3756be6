-- unlogged_loaded_files: DuckDB statement of the report over tables registered under their names.
WITH f AS (SELECT source_file, count(*) AS fact_rows, max(loaded_at) AS last_loaded_at FROM sales_fact GROUP BY source_file),
l AS (SELECT source_file, count(*) FILTER (WHERE status = 'SUCCESS') AS ok,
             count(*) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS failed FROM load_history GROUP BY source_file)
SELECT f.source_file, fact_rows, last_loaded_at, coalesce(failed, 0) AS failed_attempts
FROM f LEFT JOIN l USING (source_file) WHERE coalesce(ok, 0) = 0
