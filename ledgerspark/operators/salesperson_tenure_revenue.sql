-- salesperson_tenure_revenue: DuckDB statement of the report over tables registered under their names.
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
j AS (SELECT v.*, s.hired_on, s.left_on FROM v JOIN salespeople s ON v.salesperson_id = s.salesperson_id),
t AS (SELECT *, CAST(floor(((year(txn_date) * 12 + month(txn_date)) - (year(hired_on) * 12 + month(hired_on))) / 12) AS INTEGER) AS tenure_years FROM j)
SELECT tenure_years, count(DISTINCT salesperson_id) AS salespeople, count(*) AS lines,
  CAST(sum(net_revenue) AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN ((CAST((count(DISTINCT salesperson_id)) AS HUGEINT) * 100)) IS NULL OR ((CAST((count(DISTINCT salesperson_id)) AS HUGEINT) * 100)) = 0 OR (CAST((sum(net_revenue)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((sum(net_revenue)) * 100 AS HUGEINT)) * sign((CAST((count(DISTINCT salesperson_id)) AS HUGEINT) * 100)) * ((2 * abs(CAST((sum(net_revenue)) * 100 AS HUGEINT)) * 100 + abs((CAST((count(DISTINCT salesperson_id)) AS HUGEINT) * 100))) // (2 * abs((CAST((count(DISTINCT salesperson_id)) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS revenue_per_salesperson,
  count(*) FILTER (WHERE txn_date > left_on) AS sold_after_leaving
FROM t GROUP BY tenure_years
