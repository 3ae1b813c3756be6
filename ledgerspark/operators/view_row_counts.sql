-- view_row_counts: DuckDB statement of the report over tables registered under their names.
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
)
SELECT 'clean_transactions' AS view, count(*) AS row_count FROM v
UNION ALL SELECT 'salesperson_performance', count(*) FROM sp
UNION ALL SELECT 'monthly_summary', count(*) FROM (SELECT DISTINCT year, month, yearmonth FROM v)
