-- top_products_by_category: DuckDB statement of the report over tables registered under their names.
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
g AS (SELECT product_category, product_name, sum(net_revenue) AS rev, CAST(sum(units_sold) AS BIGINT) AS units,
             count(*) FILTER (WHERE return_flag) AS returns FROM v GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY product_category ORDER BY rev DESC NULLS LAST) AS rk FROM g)
SELECT product_category, product_name, CAST(rev AS DECIMAL(28,2)) AS revenue, units, returns, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
