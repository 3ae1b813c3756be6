-- conflicting_transaction_ids: DuckDB statement of the report over tables registered under their names.
WITH g AS (
  SELECT transaction_id, count(*) AS rows, count(DISTINCT source_file) AS files,
    count(DISTINCT (txn_date, month, year, yearmonth, region, salesperson_id, salesperson_name, product_category, product_name, customer_segment, customer_id, units_sold, unit_price, discount_pct, gross_revenue, discount_amount, net_revenue, cost_per_unit, total_cost, gross_profit, profit_margin_pct, monthly_target, return_flag, payment_method)) AS versions
  FROM sales_fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id, rows, files, versions FROM g WHERE files > 1 OR versions > 1
