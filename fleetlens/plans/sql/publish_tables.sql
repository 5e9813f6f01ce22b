-- Rows per published table; an empty table is skipped.
SELECT table_name, rows, CASE WHEN rows > 0 THEN 'published' ELSE 'skipped' END AS status FROM (
SELECT 'raw_vehicles' AS table_name, (SELECT count(*) FROM (
SELECT * REPLACE ("loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
WITH v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
shared AS (SELECT vin FROM v WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)
SELECT vehicle_id, vin, model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id, (SELECT max(landed_at) FROM vehicles) AS loaded_at FROM v WHERE vin NOT IN (SELECT vin FROM shared)
)
)) AS rows
UNION ALL
SELECT 'raw_fault_codes' AS table_name, (SELECT count(*) FROM (
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT fault_id, vehicle_id, fault_code, component, description, severity, occurred_at, odometer_at_fault_km, resolved, (SELECT max(landed_at) FROM fault_codes) AS loaded_at FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1
)
)) AS rows
UNION ALL
SELECT 'raw_repair_logs' AS table_name, (SELECT count(*) FROM (
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start", "repair_end" AT TIME ZONE 'UTC' AS "repair_end", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT repair_id, fault_id, vehicle_id, component, severity, repair_start, repair_end, mttr_hours, technician_id, service_center, parts_replaced, parts_cost_usd, labor_hours, labor_cost_usd, root_cause, warranty_claim, (SELECT max(landed_at) FROM repair_logs) AS loaded_at FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1
)
)) AS rows
UNION ALL
SELECT 'raw_telemetry' AS table_name, (SELECT count(*) FROM (
SELECT * REPLACE ("recorded_at" AT TIME ZONE 'UTC' AS "recorded_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT telemetry_id, vehicle_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km, charge_cycles, avg_regen_efficiency_pct, ota_version, ota_update_pending, hvac_hours, (SELECT max(landed_at) FROM telemetry) AS loaded_at FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1
)
)) AS rows
UNION ALL
SELECT 'mart_failure_forecast' AS table_name, (SELECT count(*) FROM (
SELECT * REPLACE ("generated_at" AT TIME ZONE 'UTC' AS "generated_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
s AS (SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS ds, component, CAST(count(*) AS DOUBLE) AS y FROM f GROUP BY ALL),
t AS (SELECT *, (year(ds) * 12 + month(ds)) - min(year(ds) * 12 + month(ds)) OVER (PARTITION BY component) AS x
      FROM s WHERE ds IS NOT NULL AND component IS NOT NULL),
fit AS (SELECT component, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, max(x) AS x_last,
               max(ds) AS ds_last, avg(y) AS historical_mean
        FROM t GROUP BY component HAVING count(*) >= 6),
sd AS (SELECT fit.component, sqrt(sum((t.y - (fit.a + fit.b * t.x)) ^ 2) / (fit.n - 2)) AS s
       FROM t JOIN fit ON t.component = fit.component GROUP BY fit.component, fit.n),
fc AS (SELECT CAST(fit.ds_last + to_months(k) AS DATE) AS ds, fit.component, fit.a + fit.b * (fit.x_last + k) AS yhat,
              sd.s, fit.historical_mean
       FROM fit JOIN sd ON fit.component = sd.component, (SELECT unnest([1, 2, 3]) AS k)),
mart AS (SELECT component, ds AS forecast_month, CAST(round_even(yhat, 2) AS DECIMAL(8, 2)) AS predicted_faults,
                CAST(round_even(yhat - 1.2816 * s, 2) AS DECIMAL(8, 2)) AS lower_bound,
                CAST(round_even(yhat + 1.2816 * s, 2) AS DECIMAL(8, 2)) AS upper_bound, CASE WHEN historical_mean = 0 THEN 'unknown' WHEN yhat / historical_mean >= 1.4 THEN 'high' WHEN yhat / historical_mean >= 1.1 THEN 'medium' ELSE 'low' END AS risk_tier,
                (SELECT max(landed_at) FROM fault_codes) AS generated_at FROM fc)
SELECT * FROM mart
)
)) AS rows
UNION ALL
SELECT 'mart_mttr' AS table_name, (SELECT count(*) FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
sr AS (SELECT *, parts_cost_usd + labor_cost_usd AS cost,
              CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS m
       FROM r WHERE mttr_hours > 0 AND repair_end > repair_start)
SELECT component, severity, m AS period_month,
       CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS avg_mttr_hours,
       CAST(round(CAST(quantile_cont(CAST(mttr_hours AS DOUBLE), 0.5) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS median_mttr_hours,
       CAST(min(mttr_hours) AS DECIMAL(10, 2)) AS min_mttr_hours,
       CAST(max(mttr_hours) AS DECIMAL(10, 2)) AS max_mttr_hours,
       count(*) AS total_repairs,
       CAST(sum(cost) AS DECIMAL(21, 2)) AS total_cost,
       CAST(round(CAST(avg(cost) AS DECIMAL(18, 6)), 2) AS DECIMAL(15, 2)) AS avg_repair_cost,
       count(*) FILTER (WHERE warranty_claim) AS warranty_claims
FROM sr GROUP BY ALL
)) AS rows
UNION ALL
SELECT 'mart_failure_rates' AS table_name, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
e AS (SELECT f.*, v.model AS vehicle_model, v.fleet_id,
             CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS m,
             date_part('year', age(f.occurred_at AT TIME ZONE 'UTC', CAST(v.manufactured_date AS TIMESTAMP))) AS age_y
      FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
      WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low'))
SELECT vehicle_id, vehicle_model, fleet_id, component, m AS period_month,
       count(*) AS total_faults,
       count(*) FILTER (WHERE severity = 'critical') AS critical_faults,
       count(*) FILTER (WHERE severity = 'high') AS high_faults,
       count(*) FILTER (WHERE severity = 'medium') AS medium_faults,
       count(*) FILTER (WHERE severity = 'low') AS low_faults,
       count(*) FILTER (WHERE resolved) AS resolved_faults,
       count(*) FILTER (WHERE NOT resolved) AS open_faults,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE NOT resolved) / count(*) AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS open_rate_pct,
       CAST(round(CAST(avg(age_y) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_vehicle_age_years
FROM e GROUP BY ALL
)) AS rows
UNION ALL
SELECT 'mart_vehicle_health' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'mart_anomaly_alerts' AS table_name, (SELECT count(*) FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
mon AS (SELECT f.vehicle_id, v.model AS vehicle_model, v.fleet_id, f.component,
               CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
               count(*) AS total_faults, count(*) FILTER (WHERE f.severity = 'critical') AS critical_faults
        FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
        WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
        GROUP BY ALL),
base AS (SELECT vehicle_id, component, avg(total_faults) AS avg_faults, stddev_samp(total_faults) AS stddev_faults,
                CAST(count(*) AS HUGEINT) AS n, CAST(sum(total_faults) AS HUGEINT) AS s,
                CAST(sum(total_faults * total_faults) AS HUGEINT) AS q
         FROM mon GROUP BY vehicle_id, component HAVING count(*) >= 3),
j AS (SELECT mon.*, b.avg_faults, b.stddev_faults, b.n * mon.total_faults - b.s AS d, b.n * b.q - b.s * b.s AS sp, b.n
      FROM mon JOIN base b ON mon.vehicle_id = b.vehicle_id AND mon.component IS NOT DISTINCT FROM b.component),
z AS (SELECT vehicle_id, vehicle_model, fleet_id, component, period_month, total_faults, critical_faults,
             avg_faults, stddev_faults,
             CAST(round(CAST(total_faults - avg_faults AS DECIMAL(18, 6)), 2) AS DECIMAL(12, 2)) AS deviation_from_mean,
             CAST(CASE WHEN sp <= 0 OR stddev_faults IS NULL THEN 0
                       ELSE round((total_faults - avg_faults) / stddev_faults, 2) END AS DECIMAL(12, 2)) AS z_score,
             (d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp) AS is_anomaly,
             CASE WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 9 * n * sp THEN 'critical'
                  WHEN d > 0 AND sp > 0 AND d * d * (n - 1) >= 4 * n * sp THEN 'warning'
                  ELSE 'normal' END AS alert_level
      FROM j)
SELECT * FROM z WHERE is_anomaly
)) AS rows
)
