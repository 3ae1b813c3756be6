-- quarterly_region_growth: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT region, year, CAST((month + 2) // 3 AS INTEGER) AS quarter, sum(net_revenue) AS rev
      FROM v WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
j AS (SELECT a.*, b.rev AS prior FROM g a LEFT JOIN g b
      ON a.region IS NOT DISTINCT FROM b.region AND a.quarter = b.quarter AND b.year = a.year - 1)
SELECT region, year, quarter, CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(prior AS DECIMAL(28,2)) AS prior_year_revenue,
  (CASE WHEN (CAST((prior) * 100 AS HUGEINT)) IS NULL OR (CAST((prior) * 100 AS HUGEINT)) = 0 OR (CAST((rev) * 100 AS HUGEINT) - CAST((prior) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 100 AS HUGEINT) - CAST((prior) * 100 AS HUGEINT)) * sign(CAST((prior) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT) - CAST((prior) * 100 AS HUGEINT)) * 1000 + abs(CAST((prior) * 100 AS HUGEINT))) // (2 * abs(CAST((prior) * 100 AS HUGEINT)))) AS DOUBLE) / 10 END) AS yoy_pct
FROM j
