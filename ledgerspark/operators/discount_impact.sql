-- discount_impact: DuckDB statement of the report over tables registered under their names.
WITH v AS (
  SELECT transaction_id, txn_date, month, year, yearmonth,
         array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
         salesperson_id, salesperson_name, product_category,
         coalesce(product_name, product_category || ' - Unknown') AS product_name,
         customer_segment, customer_id, CAST(abs(units_sold) AS INTEGER) AS units_sold, unit_price, discount_pct,
         gross_revenue, discount_amount, net_revenue, total_cost, gross_profit, profit_margin_pct, monthly_target,
         return_flag, payment_method, source_file, loaded_at
  FROM sales_fact WHERE unit_price > 0
)
SELECT discount_pct, count(*) AS transaction_count, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(discount_amount) AS DECIMAL(28,2)) AS revenue_sacrificed, (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin,
  (CASE WHEN (CAST((sum(gross_revenue)) * 100 AS HUGEINT)) IS NULL OR (CAST((sum(gross_revenue)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(discount_amount)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((sum(discount_amount)) * 100 AS HUGEINT)) * sign(CAST((sum(gross_revenue)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(discount_amount)) * 100 AS HUGEINT)) * 10000 + abs(CAST((sum(gross_revenue)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(gross_revenue)) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END) AS effective_discount_rate
FROM v WHERE return_flag = false GROUP BY discount_pct
