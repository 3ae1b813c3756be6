-- basket_size_by_segment: DuckDB statement of the report over tables registered under their names.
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
SELECT customer_segment, product_category, count(*) AS lines,
  (CASE WHEN ((CAST((count(units_sold)) AS HUGEINT) * 100)) IS NULL OR ((CAST((count(units_sold)) AS HUGEINT) * 100)) = 0 OR (CAST(sum(units_sold) AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(units_sold) AS HUGEINT) * 100) * sign((CAST((count(units_sold)) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(units_sold) AS HUGEINT) * 100) * 100 + abs((CAST((count(units_sold)) AS HUGEINT) * 100))) // (2 * abs((CAST((count(units_sold)) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_units,
  (CASE WHEN ((CAST(count(gross_revenue) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(gross_revenue) AS HUGEINT) * 100)) = 0 OR (CAST(sum(gross_revenue) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(gross_revenue) * 100 AS HUGEINT)) * sign((CAST(count(gross_revenue) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(gross_revenue) * 100 AS HUGEINT)) * 100 + abs((CAST(count(gross_revenue) AS HUGEINT) * 100))) // (2 * abs((CAST(count(gross_revenue) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_gross, max(units_sold) AS max_units
FROM v WHERE return_flag = false GROUP BY ALL
