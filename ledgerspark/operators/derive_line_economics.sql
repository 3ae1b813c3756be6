-- derive_line_economics: DuckDB statement of the report over tables registered under their names.
WITH e AS (
  SELECT f.transaction_id, f.source_file, f.return_flag, f.net_revenue AS stored_net, f.gross_profit AS stored_profit,
         CAST(abs(f.units_sold) AS DECIMAL(20,0)) AS u, f.unit_price AS p, f.discount_pct AS d, k.cost_ratio AS k
  FROM sales_fact f JOIN products k ON f.product_name = k.product_name
),
e1 AS (SELECT *, round(u * p, 2) AS gross, round(p * k, 2) AS cpu FROM e),
e2 AS (SELECT *, round(gross * d * 0.01, 2) AS disc FROM e1),
e3 AS (SELECT *, gross - disc AS net, cpu * u AS tc FROM e2),
e4 AS (SELECT *, net - tc AS profit FROM e3),
e5 AS (SELECT *, CASE WHEN return_flag THEN -abs(net) ELSE net END AS s_net,
              CASE WHEN return_flag THEN -abs(profit) ELSE profit END AS s_profit,
              CASE WHEN net > 0 THEN CAST(sign(CAST(profit * 100 AS HUGEINT)) * ((2 * abs(CAST(profit * 100 AS HUGEINT)) * 10000 + abs(CAST(net * 100 AS HUGEINT))) // (2 * abs(CAST(net * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100
                   ELSE 0 END AS margin FROM e4)
SELECT transaction_id, source_file, CAST(gross AS DECIMAL(28,2)) AS gross_revenue, CAST(disc AS DECIMAL(28,2)) AS discount_amount,
  CAST(s_net AS DECIMAL(28,2)) AS net_revenue, CAST(cpu AS DECIMAL(28,2)) AS cost_per_unit, CAST(tc AS DECIMAL(28,2)) AS total_cost,
  CAST(s_profit AS DECIMAL(28,2)) AS gross_profit,
  CAST(CASE WHEN return_flag THEN -abs(margin) ELSE margin END AS DECIMAL(28,2)) AS profit_margin_pct
FROM e5
