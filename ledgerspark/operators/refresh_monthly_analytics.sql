-- refresh_monthly_analytics: DuckDB statement of the report over tables registered under their names.
SELECT year, month, yearmonth, region, product_category, customer_segment,
  count(DISTINCT transaction_id) AS total_transactions, CAST(sum(units_sold) AS BIGINT) AS total_units,
  CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS total_gross_revenue, CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount,
  CAST(sum(net_revenue) AS DECIMAL(28,2)) AS total_net_revenue, CAST(sum(gross_profit) AS DECIMAL(28,2)) AS total_profit,
  (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin_pct, count(*) FILTER (WHERE return_flag) AS return_count,
  count(DISTINCT salesperson_id) AS active_salespeople
FROM sales_fact WHERE unit_price > 0 GROUP BY ALL
