-- late_transactions: DuckDB statement of the report over tables registered under their names.
SELECT transaction_id, source_file, txn_date, year, month, yearmonth,
  CAST((year * 12 + month) - (year(txn_date) * 12 + month(txn_date)) AS INTEGER) AS months_late
FROM sales_fact
WHERE year IS NULL OR month IS NULL OR yearmonth IS DISTINCT FROM printf('%04d-%02d', year, month)
