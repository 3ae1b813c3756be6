-- discount_elasticity: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT product_category, discount_pct, count(*) AS lines, sum(units_sold) AS u, count(units_sold) AS nu,
             sum(net_revenue) AS rev FROM v WHERE return_flag = false GROUP BY ALL),
w AS (SELECT *, max(u) FILTER (WHERE discount_pct = 0) OVER (PARTITION BY product_category) AS bu,
             max(nu) FILTER (WHERE discount_pct = 0) OVER (PARTITION BY product_category) AS bn FROM g)
SELECT product_category, discount_pct, lines, (CASE WHEN ((CAST(nu AS HUGEINT) * 100)) IS NULL OR ((CAST(nu AS HUGEINT) * 100)) = 0 OR (CAST(u AS HUGEINT) * 100) IS NULL THEN NULL ELSE CAST(sign(CAST(u AS HUGEINT) * 100) * sign((CAST(nu AS HUGEINT) * 100)) * ((2 * abs(CAST(u AS HUGEINT) * 100) * 100 + abs((CAST(nu AS HUGEINT) * 100))) // (2 * abs((CAST(nu AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_units,
  CAST(rev AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN (CAST(nu AS HUGEINT) * bu * 100) IS NULL OR (CAST(nu AS HUGEINT) * bu * 100) = 0 OR (CAST(u AS HUGEINT) * bn * 100) IS NULL THEN NULL ELSE CAST(sign(CAST(u AS HUGEINT) * bn * 100) * sign(CAST(nu AS HUGEINT) * bu * 100) * ((2 * abs(CAST(u AS HUGEINT) * bn * 100) * 10000 + abs(CAST(nu AS HUGEINT) * bu * 100)) // (2 * abs(CAST(nu AS HUGEINT) * bu * 100))) AS DOUBLE) / 100 END) AS units_index
FROM w
