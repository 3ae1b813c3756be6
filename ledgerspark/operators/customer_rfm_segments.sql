-- customer_rfm_segments: DuckDB statement of the report over tables registered under their names.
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
c AS (
  SELECT customer_id, (SELECT max(txn_date) FROM v) - max(txn_date) AS recency_days,
         count(DISTINCT transaction_id) AS frequency, CAST(sum(net_revenue) AS DECIMAL(28,2)) AS monetary
  FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id
),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC NULLS LAST) AS rr, rank() OVER (ORDER BY frequency ASC NULLS LAST) AS fr,
         rank() OVER (ORDER BY monetary ASC NULLS LAST) AS mr, count(*) OVER () AS n
  FROM c
)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
  CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score,
  CAST(1 + (5 * (rr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (fr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (mr - 1)) // n AS VARCHAR) AS rfm
FROM r
