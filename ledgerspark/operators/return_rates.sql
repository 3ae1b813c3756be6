-- return_rates: DuckDB statement of the report over tables registered under their names.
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
SELECT product_category, region, count(*) AS total_transactions, count(*) FILTER (WHERE return_flag) AS returns,
  (CASE WHEN ((CAST((count(*)) AS HUGEINT) * 100)) IS NULL OR ((CAST((count(*)) AS HUGEINT) * 100)) = 0 OR ((CAST((count(*) FILTER (WHERE return_flag)) AS HUGEINT) * 100)) IS NULL THEN NULL ELSE CAST(sign((CAST((count(*) FILTER (WHERE return_flag)) AS HUGEINT) * 100)) * sign((CAST((count(*)) AS HUGEINT) * 100)) * ((2 * abs((CAST((count(*) FILTER (WHERE return_flag)) AS HUGEINT) * 100)) * 10000 + abs((CAST((count(*)) AS HUGEINT) * 100))) // (2 * abs((CAST((count(*)) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS return_rate_pct,
  CAST(coalesce(sum(abs(net_revenue)) FILTER (WHERE return_flag), 0) AS DECIMAL(28,2)) AS revenue_lost_to_returns
FROM v GROUP BY product_category, region
