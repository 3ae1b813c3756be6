-- payment_method_mix: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT yearmonth, customer_segment, payment_method, count(*) AS transactions, sum(net_revenue) AS rev FROM v GROUP BY ALL),
w AS (SELECT *, sum(rev) OVER (PARTITION BY yearmonth, customer_segment) AS total FROM g)
SELECT yearmonth, customer_segment, payment_method, transactions, CAST(rev AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN (CAST((total) * 100 AS HUGEINT)) IS NULL OR (CAST((total) * 100 AS HUGEINT)) = 0 OR (CAST((rev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 10000 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END) AS share_pct
FROM w
