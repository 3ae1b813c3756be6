-- monthly_revenue_vs_target: DuckDB statement of the report over tables registered under their names.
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
g AS (
  SELECT year, month, yearmonth, sum(net_revenue) AS revenue, sum(monthly_target) AS t_sum,
         count(monthly_target) AS t_n, count(DISTINCT salesperson_id) AS people
  FROM v WHERE return_flag = false GROUP BY year, month, yearmonth
),
w AS (SELECT *, lag(revenue) OVER (ORDER BY year NULLS LAST, month NULLS LAST, yearmonth NULLS LAST) AS prev FROM g)
SELECT yearmonth, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN (t_n * 100) IS NULL OR (t_n * 100) = 0 OR (CAST((t_sum) * 100 AS HUGEINT) * people) IS NULL THEN NULL ELSE CAST(sign(CAST((t_sum) * 100 AS HUGEINT) * people) * sign(t_n * 100) * ((2 * abs(CAST((t_sum) * 100 AS HUGEINT) * people) * 100 + abs(t_n * 100)) // (2 * abs(t_n * 100))) AS DOUBLE) / 100 END) AS total_target,
  (CASE WHEN (CAST((t_sum) * 100 AS HUGEINT) * people) IS NULL OR (CAST((t_sum) * 100 AS HUGEINT) * people) = 0 OR (CAST((revenue) * 100 AS HUGEINT) * t_n) IS NULL THEN NULL ELSE CAST(sign(CAST((revenue) * 100 AS HUGEINT) * t_n) * sign(CAST((t_sum) * 100 AS HUGEINT) * people) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT) * t_n) * 1000 + abs(CAST((t_sum) * 100 AS HUGEINT) * people)) // (2 * abs(CAST((t_sum) * 100 AS HUGEINT) * people))) AS DOUBLE) / 10 END) AS target_ach_pct,
  CAST(prev AS DECIMAL(28,2)) AS prev_month_revenue,
  (CASE WHEN (CAST((prev) * 100 AS HUGEINT)) IS NULL OR (CAST((prev) * 100 AS HUGEINT)) = 0 OR (CAST((revenue) * 100 AS HUGEINT) - CAST((prev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((revenue) * 100 AS HUGEINT) - CAST((prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT) - CAST((prev) * 100 AS HUGEINT)) * 1000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DOUBLE) / 10 END) AS mom_growth_pct
FROM w
