-- revenue_forecast: DuckDB statement of the report over tables registered under their names.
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
s AS (SELECT region, yearmonth, sum(net_revenue) AS rev FROM r GROUP BY ALL),
b AS (SELECT CAST(strptime(min(yearmonth) || '-01', '%Y-%m-%d') AS DATE) AS lo,
             CAST(strptime(max(yearmonth) || '-01', '%Y-%m-%d') AS DATE) AS hi FROM r),
m AS (SELECT strftime(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS yearmonth FROM b),
g AS (SELECT DISTINCT region FROM r),
f AS (SELECT g.region, m.yearmonth, coalesce(s.rev, 0) AS y,
             row_number() OVER (PARTITION BY g.region ORDER BY m.yearmonth) AS t
      FROM g CROSS JOIN m LEFT JOIN s ON s.region = g.region AND s.yearmonth = m.yearmonth),
a AS (SELECT region, CAST(count(*) AS HUGEINT) AS n, CAST(sum(t) AS HUGEINT) AS st, CAST(sum(t * t) AS HUGEINT) AS stt,
             CAST(sum(y) * 100 AS HUGEINT) AS sy, CAST(sum(y * t) * 100 AS HUGEINT) AS sty, max(yearmonth) AS last
      FROM f GROUP BY region HAVING count(*) >= 2),
h AS (SELECT *, unnest([1, 2, 3]) AS h FROM a)
SELECT region, strftime(CAST(strptime(last || '-01', '%Y-%m-%d') AS DATE) + to_months(CAST(h AS INTEGER)), '%Y-%m') AS yearmonth,
  CAST(h AS INTEGER) AS h,
  (CASE WHEN ((2 * n * (n * stt - st * st)) * 100) IS NULL OR ((2 * n * (n * stt - st * st)) * 100) = 0 OR (2 * (n * stt - st * st) * sy + n * (n + 2 * h - 1) * (n * sty - st * sy)) IS NULL THEN NULL ELSE CAST(sign(2 * (n * stt - st * st) * sy + n * (n + 2 * h - 1) * (n * sty - st * sy)) * sign((2 * n * (n * stt - st * st)) * 100) * ((2 * abs(2 * (n * stt - st * st) * sy + n * (n + 2 * h - 1) * (n * sty - st * sy)) * 100 + abs((2 * n * (n * stt - st * st)) * 100)) // (2 * abs((2 * n * (n * stt - st * st)) * 100))) AS DOUBLE) / 100 END) AS forecast
FROM h
