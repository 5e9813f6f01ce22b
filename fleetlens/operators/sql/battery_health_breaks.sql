-- Month in which a vehicle's battery health began to fall at another rate.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
points AS (
  SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS month,
         date_diff('month', DATE '2020-01-01', month) AS x, sum(battery_soh_pct)::DOUBLE / count(*) - 90 AS y
  FROM t WHERE battery_soh_pct BETWEEN 0 AND 100 AND vehicle_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL),
single AS (
  SELECT vehicle_id, greatest(regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x), 1e-6) AS error FROM points
  GROUP BY vehicle_id HAVING count(*) >= 12),
divided AS (
  SELECT b.vehicle_id, b.month,
         regr_slope(p.y, p.x) FILTER (WHERE p.month < b.month) AS slope_before, regr_slope(p.y, p.x) FILTER (WHERE p.month >= b.month) AS slope_after,
         greatest(regr_syy(p.y, p.x) FILTER (WHERE p.month < b.month)
                  - (regr_sxy(p.y, p.x) FILTER (WHERE p.month < b.month)) ** 2 / regr_sxx(p.y, p.x) FILTER (WHERE p.month < b.month)
                  + regr_syy(p.y, p.x) FILTER (WHERE p.month >= b.month)
                  - (regr_sxy(p.y, p.x) FILTER (WHERE p.month >= b.month)) ** 2 / regr_sxx(p.y, p.x) FILTER (WHERE p.month >= b.month), 1e-6) AS error
  FROM points b JOIN points p ON p.vehicle_id = b.vehicle_id
  GROUP BY b.vehicle_id, b.month
  HAVING count(*) FILTER (WHERE p.month < b.month) >= 6 AND count(*) FILTER (WHERE p.month >= b.month) >= 6),
best AS (SELECT * FROM divided QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY error, month) = 1)
SELECT best.vehicle_id, best.month AS break_month, slope_before, slope_after
FROM best JOIN single ON single.vehicle_id = best.vehicle_id WHERE best.error <= single.error / 2
