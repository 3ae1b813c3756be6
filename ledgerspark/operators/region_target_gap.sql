-- region_target_gap: DuckDB statement of the report over tables registered under their names.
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
m AS (
  SELECT *, CAST(total_revenue * 100 AS HUGEINT) * 10000 AS rev_micro,
         CASE WHEN t_n = 0 THEN NULL ELSE sign(CAST(t_sum * 100 AS HUGEINT)) * ((2 * abs(CAST(t_sum * 100 AS HUGEINT)) * 100000000 + t_n) // (2 * t_n)) END AS mean_tenth_nano,
         CASE WHEN (t_sum) IS NULL OR (t_sum) = 0 OR (total_revenue) IS NULL THEN 'Below Target' WHEN ((CAST((total_revenue) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 10) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'On Target' WHEN ((CAST((total_revenue) * 100 AS HUGEINT) * (t_n) * 10) - CAST((t_sum) * 100 AS HUGEINT) * 8) * sign(CAST((t_sum) * 100 AS HUGEINT)) >= 0 THEN 'Near Target' ELSE 'Below Target' END AS performance_band
  FROM sp
),
g AS (
  SELECT year, month, yearmonth, region, sum(total_revenue) AS revenue, sum(rev_micro) AS rev_micro, sign(sum(mean_tenth_nano)) * ((abs(sum(mean_tenth_nano)) + 5000) // 10000) AS target_micro,
         count(*) FILTER (WHERE performance_band = 'On Target') AS on_target_people
  FROM m GROUP BY year, month, yearmonth, region
)
SELECT year, month, yearmonth, region, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  (CASE WHEN (CAST(1000000 AS HUGEINT)) IS NULL OR (CAST(1000000 AS HUGEINT)) = 0 OR (target_micro) IS NULL THEN NULL ELSE CAST(sign(target_micro) * sign(CAST(1000000 AS HUGEINT)) * ((2 * abs(target_micro) * 100 + abs(CAST(1000000 AS HUGEINT))) // (2 * abs(CAST(1000000 AS HUGEINT)))) AS DOUBLE) / 100 END) AS target,
  (CASE WHEN (CAST(1000000 AS HUGEINT)) IS NULL OR (CAST(1000000 AS HUGEINT)) = 0 OR (rev_micro - target_micro) IS NULL THEN NULL ELSE CAST(sign(rev_micro - target_micro) * sign(CAST(1000000 AS HUGEINT)) * ((2 * abs(rev_micro - target_micro) * 100 + abs(CAST(1000000 AS HUGEINT))) // (2 * abs(CAST(1000000 AS HUGEINT)))) AS DOUBLE) / 100 END) AS gap,
  (CASE WHEN (target_micro) IS NULL OR (target_micro) = 0 OR (rev_micro) IS NULL THEN NULL ELSE CAST(sign(rev_micro) * sign(target_micro) * ((2 * abs(rev_micro) * 1000 + abs(target_micro)) // (2 * abs(target_micro))) AS DOUBLE) / 10 END) AS attainment_pct,
  on_target_people
FROM g
