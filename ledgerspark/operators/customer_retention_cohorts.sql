-- customer_retention_cohorts: DuckDB statement of the report over tables registered under their names.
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
cf AS (SELECT *, arg_min(yearmonth, first_date) OVER (PARTITION BY customer_id) AS cohort FROM cm),
g AS (
  SELECT cohort, CAST((CAST(yearmonth[1:4] AS INTEGER) * 12 + CAST(yearmonth[6:7] AS INTEGER))
                      - (CAST(cohort[1:4] AS INTEGER) * 12 + CAST(cohort[6:7] AS INTEGER)) AS INTEGER) AS months_since,
         count(DISTINCT customer_id) AS customers
  FROM cf GROUP BY ALL
),
s AS (SELECT *, max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_size FROM g)
SELECT cohort, months_since, customers, cohort_size, (CASE WHEN ((CAST((cohort_size) AS HUGEINT) * 100)) IS NULL OR ((CAST((cohort_size) AS HUGEINT) * 100)) = 0 OR ((CAST((customers) AS HUGEINT) * 100)) IS NULL THEN NULL ELSE CAST(sign((CAST((customers) AS HUGEINT) * 100)) * sign((CAST((cohort_size) AS HUGEINT) * 100)) * ((2 * abs((CAST((customers) AS HUGEINT) * 100)) * 10000 + abs((CAST((cohort_size) AS HUGEINT) * 100))) // (2 * abs((CAST((cohort_size) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS retention_pct FROM s
