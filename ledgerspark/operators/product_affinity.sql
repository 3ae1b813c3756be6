-- product_affinity: DuckDB statement of the report over tables registered under their names.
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
b AS (SELECT DISTINCT customer_id, product_name FROM v WHERE return_flag = false AND customer_id IS NOT NULL AND product_name IN (SELECT product_name FROM products)),
p AS (SELECT product_name, count(*) AS customers FROM b GROUP BY product_name),
ab AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
  FROM b a JOIN b ON a.customer_id = b.customer_id AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, x.customers AS customers_a, y.customers AS customers_b, customers_both,
  CAST(customers_both * (SELECT count(DISTINCT customer_id) FROM b) AS DOUBLE) / CAST(x.customers * y.customers AS DOUBLE) AS lift
FROM ab JOIN p x ON x.product_name = product_a JOIN p y ON y.product_name = product_b
