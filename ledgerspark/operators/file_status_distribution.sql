-- file_status_distribution: DuckDB statement of the report over tables registered under their names.
SELECT status, count(*) AS attempts, count(DISTINCT source_file) AS files,
  (CASE WHEN ((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) IS NULL OR ((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) = 0 OR (CAST(count(*) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(CAST(count(*) AS HUGEINT) * 100) * sign((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)) * ((2 * abs(CAST(count(*) AS HUGEINT) * 100) * 10000 + abs((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history))) // (2 * abs((SELECT CAST(count(*) AS HUGEINT) * 100 FROM load_history)))) AS DOUBLE) / 100 END) AS share_pct
FROM load_history GROUP BY status
