-- view_total_reconciliation: DuckDB statement of the report over tables registered under their names.
WITH v AS (
  SELECT transaction_id, txn_date, month, year, yearmonth,
         array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
         salesperson_id, salesperson_name, product_category,
         coalesce(product_name, product_category || ' - Unknown') AS product_name,
         customer_segment, customer_id, CAST(abs(units_sold) AS INTEGER) AS units_sold, unit_price, discount_pct,
         gross_revenue, discount_amount, net_revenue, total_cost, gross_profit, profit_margin_pct, monthly_target,
         return_flag, payment_method, source_file, loaded_at
  FROM sales_fact WHERE unit_price > 0
), sp AS (
  SELECT year, month, yearmonth, region, salesperson_id, salesperson_name,
    sum(net_revenue) AS total_revenue, sum(monthly_target) AS t_sum, count(monthly_target) AS t_n,
    sum(gross_profit) AS total_profit, (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin,
    count(DISTINCT transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (WHERE return_flag) AS return_count
  FROM v GROUP BY ALL
),
ms AS (SELECT year, month, yearmonth, sum(net_revenue) AS s FROM v GROUP BY ALL),
ps AS (SELECT year, month, yearmonth, sum(total_revenue) AS p FROM sp GROUP BY ALL),
a0 AS (SELECT year, month, yearmonth, sum(net_revenue) AS n FROM sales_fact WHERE unit_price > 0
       GROUP BY year, month, yearmonth, region, product_category, customer_segment),
asum AS (SELECT year, month, yearmonth, sum(n) AS a FROM a0 GROUP BY ALL)
SELECT ms.year, ms.month, ms.yearmonth, CAST(s AS DECIMAL(28,2)) AS summary_revenue, CAST(p AS DECIMAL(28,2)) AS salesperson_revenue,
  CAST(a AS DECIMAL(28,2)) AS analytics_revenue, coalesce(s IS NOT DISTINCT FROM p AND s IS NOT DISTINCT FROM a, false) AS agree
FROM ms
LEFT JOIN ps ON ms.year IS NOT DISTINCT FROM ps.year AND ms.month IS NOT DISTINCT FROM ps.month AND ms.yearmonth IS NOT DISTINCT FROM ps.yearmonth
LEFT JOIN asum ON ms.year IS NOT DISTINCT FROM asum.year AND ms.month IS NOT DISTINCT FROM asum.month AND ms.yearmonth IS NOT DISTINCT FROM asum.yearmonth
