-- profile_raw_columns: DuckDB statement of the report over tables registered under their names.
WITH u AS (
  SELECT unnest(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold',
    'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method']) AS column_name,
    unnest([transaction_id, date, month, year, region, salesperson_id, salesperson_name, product_category, product_name, customer_segment, customer_id, units_sold,
    unit_price, discount_pct, gross_revenue, discount_amount, net_revenue, cost_per_unit, total_cost, gross_profit, profit_margin_pct, monthly_target, return_flag, payment_method]) AS value
  FROM sales_drops
),
c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL),
t AS (SELECT column_name, value, n FROM c WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1),
w AS (
  SELECT unnest(['transaction_id', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'payment_method']) AS column_name,
    unnest([30, 20, 10, 100, 50, 100, 10, 15, 20]) AS width
)
SELECT column_name, CAST(coalesce(sum(c.n) FILTER (WHERE c.value IS NULL), 0) AS BIGINT) AS nulls, count(c.value) AS distinct_values,
  CAST(coalesce(sum(c.n) FILTER (WHERE regexp_matches(c.value, '^[\s\x{B}\x{85}\p{Z}]|[\s\x{B}\x{85}\p{Z}]$')), 0) AS BIGINT) AS padded,
  any_value(t.value) AS top_value, coalesce(any_value(t.n), 0) AS top_rows,
  CASE WHEN any_value(width) IS NOT NULL THEN CAST(coalesce(sum(c.n) FILTER (WHERE length(c.value) > width), 0) AS BIGINT) END AS too_long
FROM c LEFT JOIN t USING (column_name) LEFT JOIN w USING (column_name) GROUP BY column_name
