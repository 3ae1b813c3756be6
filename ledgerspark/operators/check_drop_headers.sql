-- check_drop_headers: DuckDB statement of the report over tables registered under their names.
WITH h AS (
  SELECT source_file, feed_id, landed_at, coalesce(string_split(header, ','), []) AS names FROM drop_files
),
hc AS (
  SELECT *, list_sort(list_distinct(list_filter(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], lambda e: NOT list_contains(names, e)))) AS missing_columns,
         list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], n)))) AS extra_columns
  FROM h
)
SELECT source_file, missing_columns, extra_columns,
  len(missing_columns) = 0 AND list_filter(names, lambda n: list_contains(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], n)) <> ['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'] AS reordered,
  len(missing_columns) = 0 AS passed
FROM hc
