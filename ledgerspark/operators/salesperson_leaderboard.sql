-- salesperson_leaderboard: DuckDB statement of the report over tables registered under their names.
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
  SELECT salesperson_id, salesperson_name, region, sum(net_revenue) AS rev, sum(monthly_target) AS t_sum,
         count(monthly_target) AS t_n, (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin,
         count(DISTINCT customer_id) AS unique_customers
  FROM v WHERE year = 2024 GROUP BY ALL
)
SELECT CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank, salesperson_id, salesperson_name, region,
  CAST(rev AS DECIMAL(28,2)) AS annual_revenue,
  (CASE WHEN (t_n * 100) IS NULL OR (t_n * 100) = 0 OR (CAST((t_sum) * 100 AS HUGEINT) * 12) IS NULL THEN NULL ELSE CAST(sign(CAST((t_sum) * 100 AS HUGEINT) * 12) * sign(t_n * 100) * ((2 * abs(CAST((t_sum) * 100 AS HUGEINT) * 12) * 100 + abs(t_n * 100)) // (2 * abs(t_n * 100))) AS DOUBLE) / 100 END) AS annual_target,
  (CASE WHEN (CAST((t_sum) * 100 AS HUGEINT) * 12) IS NULL OR (CAST((t_sum) * 100 AS HUGEINT) * 12) = 0 OR (CAST((rev) * 100 AS HUGEINT) * t_n) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 100 AS HUGEINT) * t_n) * sign(CAST((t_sum) * 100 AS HUGEINT) * 12) * ((2 * abs(CAST((rev) * 100 AS HUGEINT) * t_n) * 1000 + abs(CAST((t_sum) * 100 AS HUGEINT) * 12)) // (2 * abs(CAST((t_sum) * 100 AS HUGEINT) * 12))) AS DOUBLE) / 10 END) AS target_ach_pct,
  avg_margin, unique_customers, CASE WHEN (t_sum) IS NULL OR (t_sum) = 0 OR (rev) IS NULL THEN 'Below Target' WHEN ((CAST((rev) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 120) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'On Target' WHEN ((CAST((rev) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 96) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'Near Target' ELSE 'Below Target' END AS performance_band
FROM g
