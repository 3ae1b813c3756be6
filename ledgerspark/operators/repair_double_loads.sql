-- repair_double_loads: DuckDB statement of the report over tables registered under their names.
SELECT transaction_id, txn_date, yearmonth, customer_id, net_revenue, source_file, loaded_at
FROM sales_fact f
WHERE loaded_at = (SELECT max(loaded_at) FROM sales_fact g WHERE g.source_file = f.source_file)
