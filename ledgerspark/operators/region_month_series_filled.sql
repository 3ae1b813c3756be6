-- region_month_series_filled: DuckDB statement of the report over tables registered under their names.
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
r AS (SELECT * FROM v WHERE region IS NOT NULL AND yearmonth IS NOT NULL),
s AS (SELECT region, yearmonth, sum(net_revenue) AS rev, count(*) AS n FROM r GROUP BY ALL),
b AS (SELECT CAST(strptime(min(yearmonth) || '-01', '%Y-%m-%d') AS DATE) AS lo,
             CAST(strptime(max(yearmonth) || '-01', '%Y-%m-%d') AS DATE) AS hi FROM r),
m AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS yearmonth FROM b),
g AS (SELECT DISTINCT region FROM r)
SELECT g.region, m.yearmonth, CAST(coalesce(s.rev, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(s.n, 0) AS BIGINT) AS transactions,
  s.n IS NULL AS filled
FROM g CROSS JOIN m LEFT JOIN s ON s.region = g.region AND s.yearmonth = m.yearmonth
