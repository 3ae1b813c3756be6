-- rolling_region_revenue: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT year, month, yearmonth, region, sum(net_revenue) AS rev FROM v GROUP BY ALL),
w AS (
  SELECT *, sum(rev) OVER f AS s3, count(rev) OVER f AS n3 FROM g
  WINDOW f AS (PARTITION BY region ORDER BY year NULLS FIRST, month NULLS FIRST, yearmonth NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT yearmonth, region, CAST(rev AS DECIMAL(28,2)) AS monthly_revenue, (CASE WHEN ((CAST((n3) AS HUGEINT) * 100)) IS NULL OR ((CAST((n3) AS HUGEINT) * 100)) = 0 OR (CAST((s3) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((s3) * 100 AS HUGEINT)) * sign((CAST((n3) AS HUGEINT) * 100)) * ((2 * abs(CAST((s3) * 100 AS HUGEINT)) * 100 + abs((CAST((n3) AS HUGEINT) * 100))) // (2 * abs((CAST((n3) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS rolling_3m_avg FROM w
