-- month_completeness: DuckDB statement of the report over tables registered under their names.
WITH f AS (
  SELECT feed_id, source_file, make_date(CAST(source_file[1:4] AS INTEGER), CAST(source_file[6:7] AS INTEGER), 1) AS month
  FROM drop_files WHERE regexp_matches(source_file, '^[0-9]{4}_(0[1-9]|1[0-2])_')
),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM f),
s AS (SELECT feed_id, min(month) AS first FROM f GROUP BY feed_id),
e AS (
  SELECT m.month, s.feed_id, EXISTS (SELECT 1 FROM f JOIN sales_fact x ON x.source_file = f.source_file WHERE f.feed_id = s.feed_id AND f.month = m.month) AS there
  FROM m JOIN s ON s.first <= m.month
)
SELECT strftime(month, '%Y-%m') AS file_month, count(*) AS expected_feeds, count(*) FILTER (WHERE there) AS loaded_feeds,
  coalesce(list(feed_id ORDER BY feed_id) FILTER (WHERE NOT there), []) AS missing_feeds, bool_and(there) AS complete
FROM e GROUP BY month
