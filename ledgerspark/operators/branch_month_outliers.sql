-- branch_month_outliers: DuckDB statement of the report over tables registered under their names.
WITH m AS (
  SELECT feed_id, replace(f.source_file[1:7], '_', '-') AS file_month, count(*) AS lines,
    CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(28,2)) AS revenue
  FROM sales_fact s JOIN drop_files f ON f.source_file = s.source_file
  WHERE unit_price > 0 AND regexp_matches(f.source_file, '^[0-9]{4}_(0[1-9]|1[0-2])_') GROUP BY ALL
),
-- Amounts in hundredths of a cent, so that means of two stay whole.
w AS (SELECT *, CAST(revenue * 100 AS HUGEINT) * 100 AS x, row_number() OVER b AS i, count(*) OVER (PARTITION BY feed_id) AS n FROM m WINDOW b AS (PARTITION BY feed_id ORDER BY revenue)),
t AS (SELECT *, CAST(sum(x) FILTER (WHERE 2 * i BETWEEN n AND n + 2) OVER (PARTITION BY feed_id) AS HUGEINT) // (2 - n % 2) AS typical FROM w),
a AS (SELECT *, abs(x - typical) AS away, row_number() OVER (PARTITION BY feed_id ORDER BY abs(x - typical)) AS j FROM t),
s AS (SELECT *, CAST(sum(away) FILTER (WHERE 2 * j BETWEEN n AND n + 2) OVER (PARTITION BY feed_id) AS HUGEINT) // (2 - n % 2) AS spread FROM a)
SELECT feed_id, file_month, lines, revenue, CAST(CAST(typical AS DECIMAL(38,0)) / 10000 AS DECIMAL(29,3)) AS typical_revenue,
  CASE WHEN spread > 0 THEN sign(x - typical) * CAST((2 * abs(x - typical) * 100 + spread) // (2 * spread) AS DOUBLE) / 100 END AS deviation
FROM s
