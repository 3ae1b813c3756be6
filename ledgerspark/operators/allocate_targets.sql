-- allocate_targets: DuckDB statement of the report over tables registered under their names.
WITH hc AS (SELECT region, count(*) AS headcount FROM salespeople GROUP BY region),
y AS (SELECT unnest([2022, 2023, 2024]) AS year),
j AS (SELECT s.salesperson_id, s.region, y.year, hc.headcount, t.monthly_target, t.base_year, t.growth_pct
      FROM salespeople s JOIN hc USING (region) CROSS JOIN y LEFT JOIN region_targets t USING (region))
SELECT salesperson_id, region, CAST(year AS INTEGER) AS year, headcount,
  CAST((CASE WHEN (CAST(headcount AS HUGEINT) * 1000000) IS NULL OR (CAST(headcount AS HUGEINT) * 1000000) = 0 OR (CAST(monthly_target * (100 + growth_pct * (year - base_year)) * 10000 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST(monthly_target * (100 + growth_pct * (year - base_year)) * 10000 AS HUGEINT)) * sign(CAST(headcount AS HUGEINT) * 1000000) * ((2 * abs(CAST(monthly_target * (100 + growth_pct * (year - base_year)) * 10000 AS HUGEINT)) * 100 + abs(CAST(headcount AS HUGEINT) * 1000000)) // (2 * abs(CAST(headcount AS HUGEINT) * 1000000))) AS DOUBLE) / 100 END) AS DECIMAL(28,2)) AS monthly_target
FROM j
