-- load_health: DuckDB statement of the report over tables registered under their names.
WITH ls AS (
  SELECT source_file, arg_max(rows_clean, (run_timestamp, log_id)) AS rc, arg_max(rows_rejected, (run_timestamp, log_id)) AS rr
  FROM load_history WHERE status = 'SUCCESS' GROUP BY source_file
)
SELECT (SELECT count(*) FROM load_history) AS attempts,
  (CASE WHEN ((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) IS NULL OR ((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) = 0 OR ((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history WHERE status = 'SUCCESS')) IS NULL THEN NULL ELSE CAST(sign((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history WHERE status = 'SUCCESS')) * sign((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) * ((2 * abs((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history WHERE status = 'SUCCESS')) * 10000 + abs((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history))) // (2 * abs((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)))) AS DOUBLE) / 100 END) AS success_pct,
  (SELECT count(*) FROM ls) AS files_loaded, CAST(coalesce((SELECT sum(rc) FROM ls), 0) AS BIGINT) AS rows_loaded,
  CAST(coalesce((SELECT sum(rr) FROM ls), 0) AS BIGINT) AS rows_rejected, (SELECT max(run_timestamp) FROM load_history) AS last_run
