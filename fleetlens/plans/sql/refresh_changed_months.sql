-- Months of the three raw-table marts that differ between the rows landed before 2025-05-01 and all rows.
WITH sides AS (SELECT unnest(['old', 'new']) AS side),
f AS (SELECT * FROM fault_codes, sides WHERE side = 'new' OR landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY side, fault_id ORDER BY landed_at DESC) = 1),
r AS (SELECT * FROM repair_logs, sides WHERE side = 'new' OR landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY side, repair_id ORDER BY landed_at DESC) = 1),
t AS (SELECT * FROM telemetry, sides WHERE side = 'new' OR landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY side, telemetry_id ORDER BY landed_at DESC) = 1),
mttr AS (
  SELECT side, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS month, component, severity,
         round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS mean,
         round(CAST(quantile_cont(CAST(mttr_hours AS DOUBLE), 0.5) AS DECIMAL(18, 6)), 2) AS median, count(*) AS n
  FROM r GROUP BY ALL),
rates AS (
  SELECT side, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month, vehicle_id, component, count(*) AS n,
         count(*) FILTER (WHERE severity = 'critical') AS critical, count(*) FILTER (WHERE resolved) AS resolved,
         round(CAST(100.0 * count(*) FILTER (WHERE NOT resolved) / count(*) AS DECIMAL(18, 6)), 2) AS pct
  FROM f GROUP BY ALL),
spent AS (SELECT side, fault_id, sum(parts_cost_usd + labor_cost_usd) AS cost FROM r GROUP BY ALL),
struck AS (
  SELECT f.side, vehicle_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n, sum(cost) AS cost
  FROM f LEFT JOIN spent ON spent.side = f.side AND spent.fault_id = f.fault_id
  WHERE vehicle_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL),
readings AS (
  SELECT side, vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS month,
         round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS soh, round(CAST(avg(battery_temp_c) AS DECIMAL(18, 6)), 1) AS battery,
         round(CAST(avg(motor_temp_c) AS DECIMAL(18, 6)), 1) AS motor
  FROM t GROUP BY ALL),
health AS (
  SELECT readings.*, coalesce(struck.n, 0) AS n, coalesce(struck.cost, 0) AS cost
  FROM readings LEFT JOIN struck ON struck.side = readings.side AND struck.vehicle_id = readings.vehicle_id AND struck.month = readings.month),
all_rows AS (
  SELECT 'mart_mttr_by_component' AS mart, side, month, to_json([component, severity]) AS key, to_json({m: mean, d: median, n: n}) AS row FROM mttr
  UNION ALL
  SELECT 'mart_failure_rates', side, month, to_json([vehicle_id, component]), to_json({n: n, c: critical, r: resolved, p: pct}) FROM rates
  UNION ALL
  SELECT 'mart_vehicle_health', side, month, to_json([vehicle_id]), to_json({s: soh, b: battery, m: motor, n: n, c: CAST(cost AS DECIMAL(12, 2))}) FROM health),
keys AS (
  SELECT mart, month, key, max(row) FILTER (WHERE side = 'old') AS before, max(row) FILTER (WHERE side = 'new') AS after FROM all_rows GROUP BY ALL)
SELECT mart AS mart_name, month AS period_month, count(before) AS rows_before, count(after) AS rows_after,
       count(*) FILTER (WHERE before IS DISTINCT FROM after) AS rows_changed
FROM keys GROUP BY ALL HAVING rows_changed > 0
