-- executive_kpis: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT sum(net_revenue) AS rev, sum(gross_profit) AS profit, count(DISTINCT transaction_id) AS orders,
             count(DISTINCT customer_id) AS customers FROM v)
SELECT CAST(rev AS DECIMAL(28,2)) AS revenue, CAST(profit AS DECIMAL(28,2)) AS profit,
  (CASE WHEN (CAST((rev) * 100 AS HUGEINT)) IS NULL OR (CAST((rev) * 100 AS HUGEINT)) = 0 OR (CAST((profit) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((profit) * 100 AS HUGEINT)) * sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END) AS profit_pct, orders, customers, (CASE WHEN ((CAST((customers) AS HUGEINT) * 100)) IS NULL OR ((CAST((customers) AS HUGEINT) * 100)) = 0 OR (CAST((rev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((rev) * 100 AS HUGEINT)) * sign((CAST((customers) AS HUGEINT) * 100)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) * 100 + abs((CAST((customers) AS HUGEINT) * 100))) // (2 * abs((CAST((customers) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS revenue_per_customer
FROM g
