-- customer_concentration: DuckDB statement of the report over tables registered under their names.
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
c AS (SELECT customer_id, sum(net_revenue) AS rev FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (
  SELECT customer_id, rev, row_number() OVER (ORDER BY rev DESC, customer_id ASC) AS position,
         sum(rev) OVER (ORDER BY rev DESC, customer_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(rev) OVER () AS total, count(*) OVER () AS n
  FROM c WHERE rev > 0
)
SELECT customer_id, position, CAST(rev AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN (CAST((total) * 100 AS HUGEINT)) IS NULL OR (CAST((total) * 100 AS HUGEINT)) = 0 OR (CAST((cum) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((cum) * 100 AS HUGEINT)) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((cum) * 100 AS HUGEINT)) * 1000000 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END) AS cumulative_share_pct, (CASE WHEN ((CAST((n) AS HUGEINT) * 100)) IS NULL OR ((CAST((n) AS HUGEINT) * 100)) = 0 OR ((CAST((position) AS HUGEINT) * 100)) IS NULL THEN NULL ELSE CAST(sign((CAST((position) AS HUGEINT) * 100)) * sign((CAST((n) AS HUGEINT) * 100)) * ((2 * abs((CAST((position) AS HUGEINT) * 100)) * 1000000 + abs((CAST((n) AS HUGEINT) * 100))) // (2 * abs((CAST((n) AS HUGEINT) * 100)))) AS DOUBLE) / 10000 END) AS top_pct
FROM p
