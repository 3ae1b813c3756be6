-- revenue_change_drivers: DuckDB statement of the report over tables registered under their names.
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
p AS (
  SELECT product_category, product_name, year, CAST(sum(units_sold) AS DOUBLE) AS u, sum(net_revenue) AS r
  FROM v WHERE return_flag = false AND year IS NOT NULL AND net_revenue IS NOT NULL GROUP BY ALL
),
c AS (SELECT product_category, year, sum(u) AS u, sum(r) AS r FROM p GROUP BY ALL),
price AS (
  SELECT n.product_category, n.year, sum(CAST(n.r AS DOUBLE) - n.u * CAST(o.r AS DOUBLE) / o.u) AS effect
  FROM p n JOIN p o ON n.product_category IS NOT DISTINCT FROM o.product_category AND n.product_name IS NOT DISTINCT FROM o.product_name AND o.year = n.year - 1
  WHERE n.u > 0 AND o.u > 0 GROUP BY ALL
),
e AS (
  SELECT n.product_category, n.year, n.r - o.r AS change, CASE WHEN o.u > 0 THEN (n.u - o.u) * CAST(o.r AS DOUBLE) / o.u END AS volume,
         CASE WHEN o.u > 0 THEN coalesce(x.effect, 0) END AS price
  FROM c n JOIN c o ON n.product_category IS NOT DISTINCT FROM o.product_category AND o.year = n.year - 1
  LEFT JOIN price x ON n.product_category IS NOT DISTINCT FROM x.product_category AND n.year = x.year
)
SELECT product_category, year, CAST(change AS DECIMAL(28,2)) AS revenue_change, volume AS volume_effect, price AS price_effect,
  CAST(change AS DOUBLE) - volume - price AS mix_effect
FROM e
