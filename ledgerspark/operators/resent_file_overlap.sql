-- resent_file_overlap: DuckDB statement of the report over tables registered under their names.
WITH v AS (SELECT source_file, transaction_id, net_revenue FROM sales_fact WHERE unit_price > 0),
f AS (
  SELECT DISTINCT source_file, regexp_replace(source_file, '_resend\.csv$', '.csv') AS original_file
  FROM v WHERE suffix(source_file, '_resend.csv')
),
n AS (
  SELECT f.source_file, f.original_file, v.net_revenue,
    EXISTS (SELECT 1 FROM v o WHERE o.source_file = f.original_file AND o.transaction_id = v.transaction_id) AS repeated
  FROM f JOIN v ON v.source_file = f.source_file
),
o AS (
  SELECT f.source_file, count(*) AS original_only_rows FROM f JOIN v ON v.source_file = f.original_file
  WHERE NOT EXISTS (SELECT 1 FROM v r WHERE r.source_file = f.source_file AND r.transaction_id = v.transaction_id) GROUP BY ALL
)
SELECT n.source_file, n.original_file, count(*) AS rows, count(*) FILTER (WHERE repeated) AS repeated_rows,
  CAST(coalesce(sum(net_revenue) FILTER (WHERE repeated), 0) AS DECIMAL(28,2)) AS repeated_revenue,
  coalesce(any_value(o.original_only_rows), 0) AS original_only_rows
FROM n LEFT JOIN o ON o.source_file = n.source_file GROUP BY n.source_file, n.original_file
