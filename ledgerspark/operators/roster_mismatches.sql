-- roster_mismatches: DuckDB statement of the report over tables registered under their names.
WITH p AS (SELECT salesperson_id, salesperson_name, count(*) AS rows FROM sales_drops
           WHERE salesperson_id IS NOT NULL GROUP BY ALL)
SELECT p.salesperson_id, p.salesperson_name,
  CASE WHEN s.salesperson_id IS NULL THEN 'unknown_id' ELSE 'name_differs' END AS issue,
  s.salesperson_name AS roster_name, p.rows
FROM p LEFT JOIN salespeople s ON p.salesperson_id = s.salesperson_id
WHERE s.salesperson_id IS NULL OR p.salesperson_name IS DISTINCT FROM s.salesperson_name
