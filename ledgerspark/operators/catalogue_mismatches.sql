-- catalogue_mismatches: DuckDB statement of the report over tables registered under their names.
WITH v AS (
  SELECT transaction_id, txn_date, month, year, yearmonth,
         array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
         salesperson_id, salesperson_name, product_category,
         coalesce(product_name, product_category || ' - Unknown') AS product_name,
         customer_segment, customer_id, CAST(abs(units_sold) AS INTEGER) AS units_sold, unit_price, discount_pct,
         gross_revenue, discount_amount, net_revenue, total_cost, gross_profit, profit_margin_pct, monthly_target,
         return_flag, payment_method, source_file, loaded_at
  FROM sales_fact WHERE unit_price > 0
),
p AS (SELECT product_name, product_category, count(*) AS rows, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS revenue FROM v GROUP BY ALL)
SELECT p.product_name, p.product_category,
  CASE WHEN k.product_name IS NULL THEN 'unknown_product' ELSE 'wrong_category' END AS issue, p.rows, p.revenue
FROM p LEFT JOIN products k ON p.product_name = k.product_name
WHERE k.product_name IS NULL OR p.product_category IS DISTINCT FROM k.product_category
