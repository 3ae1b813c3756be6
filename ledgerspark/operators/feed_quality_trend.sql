-- feed_quality_trend: DuckDB statement of the report over tables registered under their names.
WITH h AS (
  SELECT source_file, feed_id, landed_at, coalesce(string_split(header, ','), []) AS names FROM drop_files
),
hc AS (
  SELECT *, list_sort(list_distinct(list_filter(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], lambda e: NOT list_contains(names, e)))) AS missing_columns,
         list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(['transaction_id', 'date', 'month', 'year', 'region', 'salesperson_id', 'salesperson_name', 'product_category', 'product_name', 'customer_segment', 'customer_id', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'discount_amount', 'net_revenue', 'cost_per_unit', 'total_cost', 'gross_profit', 'profit_margin_pct', 'monthly_target', 'return_flag', 'payment_method'], n)))) AS extra_columns
  FROM h
), d AS (
  SELECT transaction_id, date, month, year, region, salesperson_id, salesperson_name, product_category, product_name, customer_segment, customer_id, units_sold, unit_price, discount_pct, gross_revenue, discount_amount, net_revenue, cost_per_unit, total_cost, gross_profit, profit_margin_pct, monthly_target, return_flag, payment_method, source_file, count(*) AS copies
  FROM sales_drops GROUP BY ALL
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS t_date,
    regexp_replace(unit_price, '^Rs\.', '') AS price_text
  FROM d
),
t AS (
  SELECT *,
    (CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(price_text AS DECIMAL(18,2)) END) AS t_price,
    (CASE WHEN regexp_matches(discount_pct, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(discount_pct AS DECIMAL(18,2)) END) AS t_discount,
    CAST(abs(CAST((CASE WHEN regexp_matches(units_sold, '^[+-]?[0-9]+$') THEN try_cast(units_sold AS INTEGER) END) AS BIGINT)) AS INTEGER) AS t_units
  FROM p
),
tagged AS (
  SELECT *,
    CASE
      WHEN t_date IS NULL THEN 'bad_date'
      WHEN NOT coalesce(regexp_matches(price_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false) THEN 'bad_price'
      WHEN NOT coalesce(t_price > 0 AND t_discount >= 0 AND t_discount <= 100 AND t_units IS NOT NULL, false) THEN 'rule'
    END AS reason
  FROM t
),
q AS (SELECT source_file, sum(copies) AS raw, count(*) FILTER (WHERE reason IS NULL) AS clean, sum(copies - 1) AS dup,
             count(*) FILTER (WHERE reason = 'bad_date') AS bd, count(*) FILTER (WHERE reason = 'bad_price') AS bp,
             count(*) FILTER (WHERE reason = 'rule') AS ru FROM tagged GROUP BY source_file),
j AS (SELECT hc.feed_id, strftime(timezone('UTC', hc.landed_at), '%Y-%m') AS landed_month, len(missing_columns) = 0 AS passed,
             coalesce(raw, 0) AS raw, coalesce(clean, 0) AS clean, coalesce(dup, 0) AS dup, coalesce(bd, 0) AS bd,
             coalesce(bp, 0) AS bp, coalesce(ru, 0) AS ru
      FROM hc LEFT JOIN q ON hc.source_file = q.source_file),
g AS (SELECT feed_id, landed_month, count(*) AS files, count(*) FILTER (WHERE NOT passed) AS header_failures,
             CAST(sum(raw) AS BIGINT) AS rows_raw, CAST(sum(clean) AS BIGINT) AS rows_clean, CAST(sum(dup) AS BIGINT) AS duplicates,
             CAST(sum(bd) AS BIGINT) AS bad_dates, CAST(sum(bp) AS BIGINT) AS bad_prices, CAST(sum(ru) AS BIGINT) AS rule_violations
      FROM j GROUP BY feed_id, landed_month)
SELECT *, (CASE WHEN ((CAST((rows_raw) AS HUGEINT) * 100)) IS NULL OR ((CAST((rows_raw) AS HUGEINT) * 100)) = 0 OR ((CAST((rows_raw - rows_clean) AS HUGEINT) * 100)) IS NULL THEN NULL ELSE CAST(sign((CAST((rows_raw - rows_clean) AS HUGEINT) * 100)) * sign((CAST((rows_raw) AS HUGEINT) * 100)) * ((2 * abs((CAST((rows_raw - rows_clean) AS HUGEINT) * 100)) * 10000 + abs((CAST((rows_raw) AS HUGEINT) * 100))) // (2 * abs((CAST((rows_raw) AS HUGEINT) * 100)))) AS DOUBLE) / 100 END) AS rejection_pct FROM g
