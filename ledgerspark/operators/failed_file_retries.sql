-- failed_file_retries: DuckDB statement of the report over tables registered under their names.
WITH g AS (
  SELECT source_file,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS failures,
    min(run_timestamp) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS first_failure,
    arg_max_null(status, (run_timestamp, log_id)) AS last_status,
    max(run_timestamp) FILTER (WHERE status = 'SUCCESS') AS last_success,
    arg_max_null(error_message, (run_timestamp, log_id)) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS last_error
  FROM load_history GROUP BY source_file
)
SELECT source_file, failures, first_failure, last_status, coalesce(last_success > first_failure, false) AS recovered, last_error
FROM g WHERE failures > 0
