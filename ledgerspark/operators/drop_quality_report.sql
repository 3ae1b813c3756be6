-- drop_quality_report: DuckDB statement of the report over tables registered under their names.
WITH d AS (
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
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows_raw, count(*) FILTER (WHERE reason IS NULL) AS rows_clean,
  CAST(sum(copies) - count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_rejected,
  CAST(sum(copies - 1) AS BIGINT) AS duplicates_removed,
  count(*) FILTER (WHERE reason = 'bad_date') AS bad_dates_dropped,
  count(*) FILTER (WHERE reason = 'bad_price') AS corrupt_prices_dropped,
  count(*) FILTER (WHERE reason = 'rule') AS rule_violations_dropped,
  CASE WHEN count(*) FILTER (WHERE reason IS NULL) > 0 THEN 'SUCCESS' ELSE 'EMPTY' END AS status
FROM tagged GROUP BY source_file
