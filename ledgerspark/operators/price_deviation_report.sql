-- price_deviation_report: DuckDB statement of the report over tables registered under their names.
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
SELECT v.transaction_id, v.source_file, v.product_name, v.unit_price, p.base_price,
  (CASE WHEN (CAST((p.base_price) * 100 AS HUGEINT)) IS NULL OR (CAST((p.base_price) * 100 AS HUGEINT)) = 0 OR (CAST((v.unit_price) * 100 AS HUGEINT) - CAST((p.base_price) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((v.unit_price) * 100 AS HUGEINT) - CAST((p.base_price) * 100 AS HUGEINT)) * sign(CAST((p.base_price) * 100 AS HUGEINT)) * ((2 * abs(CAST((v.unit_price) * 100 AS HUGEINT) - CAST((p.base_price) * 100 AS HUGEINT)) * 10000 + abs(CAST((p.base_price) * 100 AS HUGEINT))) // (2 * abs(CAST((p.base_price) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END) AS deviation_pct
FROM v JOIN products p ON v.product_name = p.product_name
WHERE p.base_price <> 0 AND abs(v.unit_price - p.base_price) * 100 > 5 * abs(p.base_price)
