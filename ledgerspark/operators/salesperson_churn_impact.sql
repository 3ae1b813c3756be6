-- salesperson_churn_impact: DuckDB statement of the report over tables registered under their names.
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
l AS (SELECT salesperson_id AS leaver, left_on FROM salespeople WHERE left_on <= (SELECT max(txn_date) FROM v)),
s AS (SELECT DISTINCT leaver, left_on, customer_id FROM v JOIN l ON salesperson_id = leaver WHERE txn_date <= left_on AND customer_id IS NOT NULL),
n AS (SELECT leaver, count(*) AS customers FROM s GROUP BY leaver)
SELECT s.leaver AS salesperson_id, s.left_on,
  CAST((CAST(v.yearmonth[1:4] AS INTEGER) - year(s.left_on)) * 12 + CAST(v.yearmonth[6:7] AS INTEGER) - month(s.left_on) AS INTEGER) AS months_after,
  any_value(n.customers) AS customers, count(DISTINCT v.customer_id) AS active_customers,
  CAST(coalesce(sum(v.net_revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(v.net_revenue) FILTER (WHERE v.salesperson_id = s.leaver), 0) AS DECIMAL(28,2)) AS leaver_revenue
FROM v JOIN s ON v.customer_id = s.customer_id JOIN n ON n.leaver = s.leaver
GROUP BY 1, 2, 3
