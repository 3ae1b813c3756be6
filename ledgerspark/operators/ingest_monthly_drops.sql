-- ingest_monthly_drops: DuckDB statement of the report over tables registered under their names.
WITH h AS (
  SELECT source_file, feed_id, landed_at, coalesce(string_split(header, ','), []) AS names FROM drop_files
),
hc AS (
  SELECT *, list_sort(list_distinct(list_filter(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], lambda e: NOT list_contains(names, e)))) AS missing_columns,
         list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], n)))) AS extra_columns
  FROM h
),
d AS (
  SELECT transaction_id, date, month, year, region, salesperson_id, salesperson_name, product_category, product_name, customer_segment, customer_id, units_sold, unit_price, discount_pct, gross_revenue, discount_amount, net_revenue, cost_per_unit, total_cost, gross_profit, profit_margin_pct, monthly_target, return_flag, payment_method, source_file, count(*) AS copies
  FROM sales_drops GROUP BY ALL
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS t_date,
    regexp_replace(unit_price, '^Rs\.', '') AS price_text
  FROM d
),
t AS (
  SELECT *,
    (CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(price_text AS DECIMAL(18,2)) END) AS t_price,
    (CASE WHEN regexp_matches(discount_pct, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(discount_pct AS DECIMAL(18,2)) END) AS t_discount,
    CAST(abs(CAST((CASE WHEN regexp_matches(units_sold, '^[+-]?[0-9]+$') THEN try_cast(units_sold AS INTEGER) END) AS BIGINT)) AS INTEGER) AS t_units
  FROM p
),
tagged AS (
  SELECT *,
    CASE
      WHEN t_date IS NULL THEN 'bad_date'
      WHEN NOT coalesce(regexp_matches(price_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false) THEN 'bad_price'
      WHEN NOT coalesce(t_price > 0 AND t_discount >= 0 AND t_discount <= 100 AND t_units IS NOT NULL, false) THEN 'rule'
    END AS reason
  FROM t
),
counts AS (
  SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows_raw, count(*) FILTER (WHERE reason IS NULL) AS rows_clean
  FROM tagged GROUP BY source_file
)
SELECT hc.source_file,
  CASE WHEN len(missing_columns) = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
  CASE WHEN len(missing_columns) = 0 THEN coalesce(rows_raw, 0) ELSE 0 END AS rows_raw,
  CASE WHEN len(missing_columns) = 0 THEN coalesce(rows_clean, 0) ELSE 0 END AS rows_clean,
  CASE WHEN len(missing_columns) = 0 THEN coalesce(rows_raw, 0) - coalesce(rows_clean, 0) ELSE 0 END AS rows_rejected,
  CASE WHEN len(missing_columns) = 0 THEN '' ELSE left('Header lacks ' || array_to_string(missing_columns, ', '), 500) END AS error_message
FROM hc LEFT JOIN counts ON counts.source_file = hc.source_file
WHERE hc.source_file NOT IN (SELECT DISTINCT source_file FROM sales_fact WHERE source_file IS NOT NULL)
