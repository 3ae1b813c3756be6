-- clean_sales_rows: DuckDB statement of the report over tables registered under their names.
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
SELECT transaction_id, t_date AS txn_date, (CASE WHEN regexp_matches(month, '^[+-]?[0-9]+$') THEN try_cast(month AS INTEGER) END) AS month, (CASE WHEN regexp_matches(year, '^[+-]?[0-9]+$') THEN try_cast(year AS INTEGER) END) AS year,
    strftime(t_date, '%Y-%m') AS yearmonth,
    array_to_string(list_transform(string_split(lower(region), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region, salesperson_id, salesperson_name, product_category,
    coalesce(product_name, product_category || ' - Unknown Product') AS product_name,
    customer_segment, customer_id, t_units AS units_sold, t_price AS unit_price, t_discount AS discount_pct,
    (CASE WHEN regexp_matches(gross_revenue, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(gross_revenue AS DECIMAL(18,2)) END) AS gross_revenue, (CASE WHEN regexp_matches(discount_amount, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(discount_amount AS DECIMAL(18,2)) END) AS discount_amount, (CASE WHEN regexp_matches(net_revenue, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(net_revenue AS DECIMAL(18,2)) END) AS net_revenue, (CASE WHEN regexp_matches(cost_per_unit, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(cost_per_unit AS DECIMAL(18,2)) END) AS cost_per_unit, (CASE WHEN regexp_matches(total_cost, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(total_cost AS DECIMAL(18,2)) END) AS total_cost, (CASE WHEN regexp_matches(gross_profit, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(gross_profit AS DECIMAL(18,2)) END) AS gross_profit, (CASE WHEN regexp_matches(profit_margin_pct, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(profit_margin_pct AS DECIMAL(18,2)) END) AS profit_margin_pct, (CASE WHEN regexp_matches(monthly_target, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast(monthly_target AS DECIMAL(18,2)) END) AS monthly_target,
    CASE WHEN lower(return_flag) IN ('true','t','yes','y','1') THEN true
         WHEN lower(return_flag) IN ('false','f','no','n','0') THEN false END AS return_flag,
    payment_method, source_file
FROM tagged WHERE reason IS NULL
