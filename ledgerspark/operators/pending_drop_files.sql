-- pending_drop_files: DuckDB statement of the report over tables registered under their names.
SELECT source_file, feed_id, landed_at FROM drop_files
WHERE source_file NOT IN (SELECT DISTINCT source_file FROM sales_fact WHERE source_file IS NOT NULL)
