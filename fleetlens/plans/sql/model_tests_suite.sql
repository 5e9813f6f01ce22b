-- The 37 model tests; a uniqueness failure counts repeated values.
WITH raw_vehicles AS (
SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1
),
raw_fault_codes AS (
SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1
),
raw_repair_logs AS (
SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1
),
raw_telemetry AS (
SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1
),
stg_vehicles AS (
SELECT vehicle_id, vin, model AS vehicle_model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id
FROM vehicles
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1
),
stg_fault_codes AS (
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT fault_id, vehicle_id, fault_code, component, description AS fault_description, severity,
       occurred_at, odometer_at_fault_km, resolved AS is_resolved
FROM f
WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
)
),
stg_repair_logs AS (
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start", "repair_end" AT TIME ZONE 'UTC' AS "repair_end") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT repair_id, fault_id, vehicle_id, component, severity, repair_start, repair_end, mttr_hours,
       technician_id, service_center, parts_replaced, parts_cost_usd, labor_hours, labor_cost_usd,
       root_cause, warranty_claim AS is_warranty_claim
FROM r
WHERE mttr_hours > 0 AND repair_end > repair_start
)
),
stg_telemetry AS (
SELECT * REPLACE ("recorded_at" AT TIME ZONE 'UTC' AS "recorded_at") FROM (
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1)
SELECT telemetry_id, vehicle_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km,
       charge_cycles, avg_regen_efficiency_pct AS regen_efficiency_pct, ota_version, ota_update_pending, hvac_hours
FROM t
WHERE battery_soh_pct BETWEEN 0 AND 100
)
),
int_vehicle_faults AS (
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1)
SELECT f.fault_id, f.vehicle_id, f.fault_code, f.component, f.description AS fault_description, f.severity,
       f.occurred_at, f.odometer_at_fault_km, f.resolved AS is_resolved,
       CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS fault_month,
       v.model AS vehicle_model, v.fleet_id, v.battery_capacity_kwh, v.manufactured_date,
       CAST(date_part('year', age(f.occurred_at AT TIME ZONE 'UTC', CAST(v.manufactured_date AS TIMESTAMP))) AS INTEGER) AS vehicle_age_years
FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
)
),
int_repair_enriched AS (
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start", "repair_end" AT TIME ZONE 'UTC' AS "repair_end", "fault_occurred_at" AT TIME ZONE 'UTC' AS "fault_occurred_at") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
sr AS (SELECT * FROM r WHERE mttr_hours > 0 AND repair_end > repair_start),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sf AS (SELECT * FROM f WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1)
SELECT sr.repair_id, sr.fault_id, sr.vehicle_id, sr.component, sr.severity, sr.repair_start, sr.repair_end,
       sr.mttr_hours, sr.technician_id, sr.service_center, sr.parts_replaced, sr.parts_cost_usd, sr.labor_hours,
       sr.labor_cost_usd, sr.root_cause, sr.warranty_claim AS is_warranty_claim,
       CAST(sr.parts_cost_usd + sr.labor_cost_usd AS DECIMAL(11, 2)) AS total_repair_cost,
       CAST(date_trunc('month', sr.repair_start AT TIME ZONE 'UTC') AS DATE) AS repair_month,
       sf.fault_code, sf.occurred_at AS fault_occurred_at, v.model AS vehicle_model, v.fleet_id
FROM sr LEFT JOIN sf ON sr.fault_id = sf.fault_id LEFT JOIN v ON sr.vehicle_id = v.vehicle_id
)
),
mart_mttr AS (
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
),
mart_anomaly_alerts AS (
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
)
SELECT 'model_tests' AS suite, 'raw_vehicles' AS table_name, 'vehicle_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM raw_vehicles) AS evaluated, (SELECT count(*) FROM (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT vehicle_id FROM raw_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_vehicles) AS evaluated, (SELECT count(*) FROM raw_vehicles WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM raw_vehicles WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_vehicles' AS table_name, 'vin' AS column_name, 'unique' AS rule, (SELECT count(*) FROM raw_vehicles) AS evaluated, (SELECT count(*) FROM (SELECT vin FROM raw_vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT vin FROM raw_vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_vehicles' AS table_name, 'vin' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_vehicles) AS evaluated, (SELECT count(*) FROM raw_vehicles WHERE vin IS NULL) AS failed, (SELECT count(*) FROM raw_vehicles WHERE vin IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_fault_codes' AS table_name, 'fault_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM raw_fault_codes) AS evaluated, (SELECT count(*) FROM (SELECT fault_id FROM raw_fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT fault_id FROM raw_fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_fault_codes' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_fault_codes) AS evaluated, (SELECT count(*) FROM raw_fault_codes WHERE fault_id IS NULL) AS failed, (SELECT count(*) FROM raw_fault_codes WHERE fault_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_repair_logs' AS table_name, 'repair_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM raw_repair_logs) AS evaluated, (SELECT count(*) FROM (SELECT repair_id FROM raw_repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT repair_id FROM raw_repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_repair_logs' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_repair_logs) AS evaluated, (SELECT count(*) FROM raw_repair_logs WHERE repair_id IS NULL) AS failed, (SELECT count(*) FROM raw_repair_logs WHERE repair_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_telemetry' AS table_name, 'telemetry_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM raw_telemetry) AS evaluated, (SELECT count(*) FROM (SELECT telemetry_id FROM raw_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT telemetry_id FROM raw_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_telemetry' AS table_name, 'telemetry_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_telemetry) AS evaluated, (SELECT count(*) FROM raw_telemetry WHERE telemetry_id IS NULL) AS failed, (SELECT count(*) FROM raw_telemetry WHERE telemetry_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_fault_codes' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_fault_codes) AS evaluated, (SELECT count(*) FROM raw_fault_codes WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM raw_fault_codes WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_repair_logs' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_repair_logs) AS evaluated, (SELECT count(*) FROM raw_repair_logs WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM raw_repair_logs WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_telemetry' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_telemetry) AS evaluated, (SELECT count(*) FROM raw_telemetry WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM raw_telemetry WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_fault_codes' AS table_name, 'severity' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM raw_fault_codes) AS evaluated, (SELECT count(*) FROM raw_fault_codes WHERE severity IS NULL) AS failed, (SELECT count(*) FROM raw_fault_codes WHERE severity IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'raw_fault_codes' AS table_name, 'severity' AS column_name, 'accepted_values' AS rule, (SELECT count(*) FROM raw_fault_codes) AS evaluated, (SELECT count(*) FROM raw_fault_codes WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) AS failed, (SELECT count(*) FROM raw_fault_codes WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_vehicles' AS table_name, 'vehicle_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM stg_vehicles) AS evaluated, (SELECT count(*) FROM (SELECT vehicle_id FROM stg_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT vehicle_id FROM stg_vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_vehicles) AS evaluated, (SELECT count(*) FROM stg_vehicles WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM stg_vehicles WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_vehicles' AS table_name, 'vin' AS column_name, 'unique' AS rule, (SELECT count(*) FROM stg_vehicles) AS evaluated, (SELECT count(*) FROM (SELECT vin FROM stg_vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT vin FROM stg_vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_vehicles' AS table_name, 'vin' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_vehicles) AS evaluated, (SELECT count(*) FROM stg_vehicles WHERE vin IS NULL) AS failed, (SELECT count(*) FROM stg_vehicles WHERE vin IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_fault_codes' AS table_name, 'fault_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM stg_fault_codes) AS evaluated, (SELECT count(*) FROM (SELECT fault_id FROM stg_fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT fault_id FROM stg_fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_fault_codes' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_fault_codes) AS evaluated, (SELECT count(*) FROM stg_fault_codes WHERE fault_id IS NULL) AS failed, (SELECT count(*) FROM stg_fault_codes WHERE fault_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_repair_logs' AS table_name, 'repair_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM stg_repair_logs) AS evaluated, (SELECT count(*) FROM (SELECT repair_id FROM stg_repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT repair_id FROM stg_repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_repair_logs' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_repair_logs) AS evaluated, (SELECT count(*) FROM stg_repair_logs WHERE repair_id IS NULL) AS failed, (SELECT count(*) FROM stg_repair_logs WHERE repair_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_telemetry' AS table_name, 'telemetry_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM stg_telemetry) AS evaluated, (SELECT count(*) FROM (SELECT telemetry_id FROM stg_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT telemetry_id FROM stg_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_telemetry' AS table_name, 'telemetry_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_telemetry) AS evaluated, (SELECT count(*) FROM stg_telemetry WHERE telemetry_id IS NULL) AS failed, (SELECT count(*) FROM stg_telemetry WHERE telemetry_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_fault_codes' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_fault_codes) AS evaluated, (SELECT count(*) FROM stg_fault_codes WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM stg_fault_codes WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_fault_codes' AS table_name, 'is_resolved' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_fault_codes) AS evaluated, (SELECT count(*) FROM stg_fault_codes WHERE is_resolved IS NULL) AS failed, (SELECT count(*) FROM stg_fault_codes WHERE is_resolved IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_repair_logs' AS table_name, 'mttr_hours' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_repair_logs) AS evaluated, (SELECT count(*) FROM stg_repair_logs WHERE mttr_hours IS NULL) AS failed, (SELECT count(*) FROM stg_repair_logs WHERE mttr_hours IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_telemetry) AS evaluated, (SELECT count(*) FROM stg_telemetry WHERE battery_soh_pct IS NULL) AS failed, (SELECT count(*) FROM stg_telemetry WHERE battery_soh_pct IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'stg_fault_codes' AS table_name, 'severity' AS column_name, 'accepted_values' AS rule, (SELECT count(*) FROM stg_fault_codes) AS evaluated, (SELECT count(*) FROM stg_fault_codes WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) AS failed, (SELECT count(*) FROM stg_fault_codes WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'int_vehicle_faults' AS table_name, 'fault_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM int_vehicle_faults) AS evaluated, (SELECT count(*) FROM (SELECT fault_id FROM int_vehicle_faults WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT fault_id FROM int_vehicle_faults WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'int_vehicle_faults' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_vehicle_faults) AS evaluated, (SELECT count(*) FROM int_vehicle_faults WHERE fault_id IS NULL) AS failed, (SELECT count(*) FROM int_vehicle_faults WHERE fault_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'int_repair_enriched' AS table_name, 'repair_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM int_repair_enriched) AS evaluated, (SELECT count(*) FROM (SELECT repair_id FROM int_repair_enriched WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) AS failed, (SELECT count(*) FROM (SELECT repair_id FROM int_repair_enriched WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'int_repair_enriched' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_repair_enriched) AS evaluated, (SELECT count(*) FROM int_repair_enriched WHERE repair_id IS NULL) AS failed, (SELECT count(*) FROM int_repair_enriched WHERE repair_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'mart_mttr' AS table_name, 'component' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_mttr) AS evaluated, (SELECT count(*) FROM mart_mttr WHERE component IS NULL) AS failed, (SELECT count(*) FROM mart_mttr WHERE component IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'mart_anomaly_alerts' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_anomaly_alerts) AS evaluated, (SELECT count(*) FROM mart_anomaly_alerts WHERE vehicle_id IS NULL) AS failed, (SELECT count(*) FROM mart_anomaly_alerts WHERE vehicle_id IS NULL) = 0 AS success
UNION ALL
SELECT 'model_tests' AS suite, 'mart_anomaly_alerts' AS table_name, 'alert_level' AS column_name, 'accepted_values' AS rule, (SELECT count(*) FROM mart_anomaly_alerts) AS evaluated, (SELECT count(*) FROM mart_anomaly_alerts WHERE alert_level IS NOT NULL AND alert_level NOT IN ('critical', 'warning')) AS failed, (SELECT count(*) FROM mart_anomaly_alerts WHERE alert_level IS NOT NULL AND alert_level NOT IN ('critical', 'warning')) = 0 AS success
