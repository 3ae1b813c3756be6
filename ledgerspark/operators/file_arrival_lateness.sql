-- file_arrival_lateness: DuckDB statement of the report over tables registered under their names.
WITH f AS (
  SELECT source_file, landed_at, CAST(source_file[1:4] AS INTEGER) AS y, CAST(source_file[6:7] AS INTEGER) AS m
  FROM drop_files WHERE regexp_matches(source_file, '^[0-9]{4}_(0[1-9]|1[0-2])_')
),
b AS (SELECT *, make_timestamptz(CASE WHEN m = 12 THEN y + 1 ELSE y END, CASE WHEN m = 12 THEN 1 ELSE m + 1 END, 1, 0, 0, 0, 'UTC') AS month_end FROM f)
SELECT source_file, printf('%04d-%02d', y, m) AS file_month, landed_at,
  CAST(trunc((epoch_us(landed_at) - epoch_us(month_end)) / 86400000000) AS INTEGER) AS days_after_month_end,
  trunc((epoch_us(landed_at) - epoch_us(month_end)) / 86400000000) > 10 AS late
FROM b
