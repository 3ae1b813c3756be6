-- ytd_region_revenue: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT region, year, month, sum(net_revenue) AS rev FROM v WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT region, year, month, CAST(rev AS DECIMAL(28,2)) AS monthly_revenue,
  CAST(sum(rev) OVER (PARTITION BY region, year ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ytd_revenue
FROM g
