-- double_loaded_files: DuckDB statement of the report over tables registered under their names.
WITH l AS (SELECT source_file, loaded_at, count(*) AS n FROM sales_fact GROUP BY ALL)
SELECT source_file, count(loaded_at) AS loads, CAST(sum(n) AS BIGINT) AS rows, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at, arg_max(n, loaded_at) AS rows_in_latest_load
FROM l GROUP BY source_file HAVING count(loaded_at) > 1
