-- customer_segment_changes: DuckDB statement of the report over tables registered under their names.
WITH s AS (
  SELECT customer_id, customer_segment, list_sort(list(DISTINCT yearmonth)) AS months, count(*) AS lines,
    CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue
  FROM sales_fact WHERE unit_price > 0 AND customer_id IS NOT NULL AND customer_segment IS NOT NULL GROUP BY ALL
)
SELECT * FROM s WHERE customer_id IN (SELECT customer_id FROM s GROUP BY customer_id HAVING count(*) > 1)
