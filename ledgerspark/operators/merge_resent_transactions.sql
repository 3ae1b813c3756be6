-- merge_resent_transactions: DuckDB statement of the report over tables registered under their names.
WITH r AS (SELECT DISTINCT source_file, transaction_id FROM sales_fact WHERE source_file LIKE '%\_resend.csv' ESCAPE '\' AND transaction_id IS NOT NULL)
SELECT transaction_id, txn_date, yearmonth, customer_id, net_revenue, source_file, loaded_at
FROM sales_fact f
WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.transaction_id = f.transaction_id AND r.source_file = regexp_replace(f.source_file, '\.csv$', '_resend.csv') AND r.source_file <> f.source_file
)
