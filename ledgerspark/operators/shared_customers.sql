-- shared_customers: DuckDB statement of the report over tables registered under their names.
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
ps AS (SELECT customer_id, salesperson_id, sum(net_revenue) AS rev FROM v
       WHERE customer_id IS NOT NULL AND salesperson_id IS NOT NULL GROUP BY ALL),
g AS (
  SELECT customer_id, count(*) AS salespeople, sum(rev) AS revenue,
         arg_min_null(salesperson_id, (rev IS NULL, -rev, salesperson_id)) AS top_salesperson,
         arg_min_null(rev, (rev IS NULL, -rev, salesperson_id)) AS top_rev
  FROM ps GROUP BY customer_id
)
SELECT customer_id, salespeople, CAST(revenue AS DECIMAL(28,2)) AS revenue, top_salesperson,
  (CASE WHEN (CAST((revenue) * 100 AS HUGEINT)) IS NULL OR (CAST((revenue) * 100 AS HUGEINT)) = 0 OR (CAST((top_rev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((top_rev) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((top_rev) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END) AS top_share_pct
FROM g WHERE salespeople >= 2
