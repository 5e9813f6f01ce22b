-- Monthly battery and temperature means with that month's distinct faults and their true repair cost.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
tm AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              CAST(round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS avg_battery_soh_pct,
              CAST(round(CAST(avg(battery_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_battery_temp_c,
              CAST(round(CAST(avg(motor_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_motor_temp_c
       FROM t GROUP BY ALL),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
fm AS (SELECT f.vehicle_id, CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              count(DISTINCT f.fault_id) AS n,
              sum((SELECT sum(r.parts_cost_usd + r.labor_cost_usd) FROM r WHERE r.fault_id = f.fault_id)) AS cost
       FROM f WHERE f.vehicle_id IS NOT NULL AND f.occurred_at IS NOT NULL GROUP BY ALL)
SELECT tm.*, CAST(coalesce(fm.n, 0) AS INTEGER) AS total_fault_count,
       CAST(coalesce(fm.cost, 0) AS DECIMAL(12, 2)) AS total_repair_cost
FROM tm LEFT JOIN fm ON tm.vehicle_id = fm.vehicle_id AND tm.period_month = fm.period_month
