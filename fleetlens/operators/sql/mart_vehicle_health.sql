-- Telemetry-driven monthly scorecard with that month's faults and repairs, 0 when absent.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
tm AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              CAST(round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS avg_battery_soh_pct,
              CAST(min(battery_soh_pct) AS DECIMAL(5, 2)) AS min_battery_soh_pct,
              CAST(round(CAST(avg(battery_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_battery_temp_c,
              CAST(round(CAST(avg(motor_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_motor_temp_c,
              CAST(round(CAST(avg(avg_regen_efficiency_pct) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_regen_efficiency_pct,
              max(charge_cycles) AS max_charge_cycles, bool_or(ota_update_pending) AS has_pending_ota
       FROM t WHERE battery_soh_pct BETWEEN 0 AND 100 GROUP BY ALL),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
fm AS (SELECT vehicle_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              count(*) AS total_faults, count(*) FILTER (WHERE severity = 'critical') AS critical_faults
       FROM f WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low') GROUP BY ALL),
r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
rm AS (SELECT vehicle_id, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS period_month,
              sum(parts_cost_usd + labor_cost_usd) AS cost,
              CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS mttr, count(*) AS n
       FROM r WHERE mttr_hours > 0 AND repair_end > repair_start GROUP BY ALL)
SELECT tm.*, coalesce(fm.total_faults, 0) AS total_faults, coalesce(fm.critical_faults, 0) AS critical_faults,
       CAST(coalesce(rm.cost, 0) AS DECIMAL(21, 2)) AS total_repair_cost,
       CAST(coalesce(rm.mttr, 0) AS DECIMAL(10, 2)) AS avg_mttr_hours, coalesce(rm.n, 0) AS total_repairs
FROM tm
LEFT JOIN fm ON tm.vehicle_id = fm.vehicle_id AND tm.period_month = fm.period_month
LEFT JOIN rm ON tm.vehicle_id = rm.vehicle_id AND tm.period_month = rm.period_month
