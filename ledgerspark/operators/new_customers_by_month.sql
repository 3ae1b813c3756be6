-- new_customers_by_month: DuckDB statement of the report over tables registered under their names.
WITH v AS (
  SELECT transaction_id, txn_date, month, year, yearmonth,
         array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
         salesperson_id, salesperson_name, product_category,
         coalesce(product_name, product_category || ' - Unknown') AS product_name,
         customer_segment, customer_id, CAST(abs(units_sold) AS INTEGER) AS units_sold, unit_price, discount_pct,
         gross_revenue, discount_amount, net_revenue, total_cost, gross_profit, profit_margin_pct, monthly_target,
         return_flag, payment_method, source_file, loaded_at
  FROM sales_fact WHERE unit_price > 0
), cm AS (
  SELECT customer_id, yearmonth, sum(net_revenue) AS rev, min(txn_date) AS first_date FROM v
  WHERE customer_id IS NOT NULL GROUP BY customer_id, yearmonth
),
cf AS (SELECT *, arg_min(yearmonth, first_date) OVER (PARTITION BY customer_id) AS cohort FROM cm)
SELECT yearmonth, count(DISTINCT customer_id) AS active_customers,
  count(*) FILTER (WHERE yearmonth = cohort) AS new_customers,
  CAST(coalesce(sum(rev) FILTER (WHERE yearmonth = cohort), 0) AS DECIMAL(28,2)) AS new_customer_revenue
FROM cf GROUP BY yearmonth
