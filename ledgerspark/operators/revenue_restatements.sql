-- revenue_restatements: DuckDB statement of the report over tables registered under their names.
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
a AS (
  SELECT yearmonth,
         CAST((year(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) - CAST(yearmonth[1:4] AS INTEGER)) * 12
              + month(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) - CAST(yearmonth[6:7] AS INTEGER) AS INTEGER) AS months_after,
         count(*) AS added_rows, coalesce(sum(net_revenue), 0) AS added
  FROM v GROUP BY ALL
),
b AS (
  SELECT *, sum(added) OVER (PARTITION BY yearmonth ORDER BY months_after NULLS LAST ROWS UNBOUNDED PRECEDING) AS reported,
         sum(added) OVER (PARTITION BY yearmonth) AS final
  FROM a
),
c AS (SELECT *, CAST(reported * 100 AS HUGEINT) AS p, CAST(final * 100 AS HUGEINT) AS q FROM b)
SELECT yearmonth, months_after, added_rows, CAST(added AS DECIMAL(28,2)) AS added_revenue, CAST(reported AS DECIMAL(28,2)) AS reported_revenue,
  CASE WHEN q <> 0 THEN CAST(sign(p) * sign(q) * ((2 * abs(p) * 10000 + abs(q)) // (2 * abs(q))) AS DOUBLE) / 100 END AS reported_pct
FROM c
