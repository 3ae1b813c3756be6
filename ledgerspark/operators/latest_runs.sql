-- latest_runs: DuckDB statement of the report over tables registered under their names.
WITH lv AS (
  SELECT log_id, run_timestamp, source_file, rows_raw, rows_clean, rows_rejected,
    (CASE WHEN (CAST(rows_raw AS HUGEINT) * 100) IS NULL OR (CAST(rows_raw AS HUGEINT) * 100) = 0 OR (CAST(rows_rejected AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(CAST(rows_rejected AS HUGEINT) * 100) * sign(CAST(rows_raw AS HUGEINT) * 100) * ((2 * abs(CAST(rows_rejected AS HUGEINT) * 100) * 10000 + abs(CAST(rows_raw AS HUGEINT) * 100)) // (2 * abs(CAST(rows_raw AS HUGEINT) * 100))) AS DOUBLE) / 100 END) AS rejection_rate_pct,
    status, error_message,
    CAST(floor(epoch_us(run_timestamp) / 1000000) AS BIGINT)
      - lag(CAST(floor(epoch_us(run_timestamp) / 1000000) AS BIGINT)) OVER (ORDER BY run_timestamp, log_id) AS seconds_since_last_run
  FROM load_history
)
SELECT log_id, run_timestamp, source_file, status, rejection_rate_pct, seconds_since_last_run
FROM lv ORDER BY run_timestamp DESC, log_id DESC LIMIT 5
