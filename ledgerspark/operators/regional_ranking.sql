-- regional_ranking: DuckDB statement of the report over tables registered under their names.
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
  SELECT region, year, sum(net_revenue) AS rev, sum(gross_profit) AS profit, (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin,
         count(DISTINCT salesperson_id) AS headcount
  FROM v GROUP BY region, year
)
SELECT region, year, CAST(rev AS DECIMAL(28,2)) AS annual_revenue, CAST(profit AS DECIMAL(28,2)) AS annual_profit,
  avg_margin, headcount, (CASE WHEN ((CAST((headcount) AS HUGEINT) * 100)) IS NULL OR ((CAST((headcount) AS HUGEINT) * 100)) = 0 OR (CAST((rev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign((CAST((headcount) AS HUGEINT) * 100)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 100 + abs((CAST((headcount) AS HUGEINT) * 100))) // (2 * abs((CAST((headcount) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS revenue_per_head,
  CAST(rank() OVER (PARTITION BY year ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
