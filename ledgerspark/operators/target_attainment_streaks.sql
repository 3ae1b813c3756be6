-- target_attainment_streaks: DuckDB statement of the report over tables registered under their names.
WITH v AS (
  SELECT transaction_id, txn_date, month, year, yearmonth,
         array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region,
         salesperson_id, salesperson_name, product_category,
         coalesce(product_name, product_category || ' - Unknown') AS product_name,
         customer_segment, customer_id, CAST(abs(units_sold) AS INTEGER) AS units_sold, unit_price, discount_pct,
         gross_revenue, discount_amount, net_revenue, total_cost, gross_profit, profit_margin_pct, monthly_target,
         return_flag, payment_method, source_file, loaded_at
  FROM sales_fact WHERE unit_price > 0
), sp AS (
  SELECT year, month, yearmonth, region, salesperson_id, salesperson_name,
    sum(net_revenue) AS total_revenue, sum(monthly_target) AS t_sum, count(monthly_target) AS t_n,
    sum(gross_profit) AS total_profit, (CASE WHEN ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) IS NULL OR ((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) = 0 OR (CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * sign((CAST(count(profit_margin_pct) AS HUGEINT) * 100)) * ((2 * abs(CAST(sum(profit_margin_pct) * 100 AS HUGEINT)) * 100 + abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100))) // (2 * abs((CAST(count(profit_margin_pct) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS avg_margin,
    count(DISTINCT transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (WHERE return_flag) AS return_count
  FROM v GROUP BY ALL
),
b AS (SELECT salesperson_id, yearmonth, CASE WHEN (t_sum) IS NULL OR (t_sum) = 0 OR (total_revenue) IS NULL THEN 'Below Target' WHEN ((CAST((total_revenue) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 10) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'On Target' WHEN ((CAST((total_revenue) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 8) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'Near Target' ELSE 'Below Target' END AS performance_band FROM sp),
m AS (SELECT salesperson_id, yearmonth, bool_and(performance_band = 'On Target') AS is_on,
             CAST(yearmonth[1:4] AS INTEGER) * 12 + CAST(yearmonth[6:7] AS INTEGER) AS mi
      FROM b WHERE salesperson_id IS NOT NULL AND yearmonth IS NOT NULL GROUP BY salesperson_id, yearmonth),
o AS (SELECT *, mi - row_number() OVER (PARTITION BY salesperson_id ORDER BY mi) AS island FROM m WHERE is_on),
r AS (SELECT salesperson_id, island, count(*) AS len, min(yearmonth) AS s, max(yearmonth) AS e FROM o GROUP BY ALL),
best AS (SELECT salesperson_id, arg_max(len, (len, -island)) AS len, arg_max(s, (len, -island)) AS s,
                arg_max(e, (len, -island)) AS e FROM r GROUP BY salesperson_id),
t AS (SELECT salesperson_id, count(*) AS months, count(*) FILTER (WHERE is_on) AS on_target_months FROM m GROUP BY salesperson_id)
SELECT t.salesperson_id, months, on_target_months, CAST(coalesce(best.len, 0) AS BIGINT) AS longest_streak,
  best.s AS streak_start, best.e AS streak_end
FROM t LEFT JOIN best ON t.salesperson_id = best.salesperson_id
