-- The seventeen raw-table checks.
SELECT 'raw_checks' AS suite, 'fault_codes' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fault_id IS NULL) AS failed, count(*) FILTER (WHERE fault_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'raw_checks' AS suite, 'fault_codes' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'raw_checks' AS suite, 'fault_codes' AS table_name, 'severity' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NULL) AS failed, count(*) FILTER (WHERE severity IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'raw_checks' AS suite, 'fault_codes' AS table_name, 'occurred_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE occurred_at IS NULL) AS failed, count(*) FILTER (WHERE occurred_at IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_id IS NULL) AS failed, count(*) FILTER (WHERE repair_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours IS NULL) AS failed, count(*) FILTER (WHERE mttr_hours IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'repair_start' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_start IS NULL) AS failed, count(*) FILTER (WHERE repair_start IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'telemetry' AS table_name, 'telemetry_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE telemetry_id IS NULL) AS failed, count(*) FILTER (WHERE telemetry_id IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'raw_checks' AS suite, 'telemetry' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'raw_checks' AS suite, 'telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_soh_pct IS NULL) AS failed, count(*) FILTER (WHERE battery_soh_pct IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'raw_checks' AS suite, 'vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'raw_checks' AS suite, 'vehicles' AS table_name, 'model' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE model IS NULL) AS failed, count(*) FILTER (WHERE model IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'raw_checks' AS suite, 'fault_codes' AS table_name, 'severity' AS column_name, 'accepted_values' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) AS failed, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'positive' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours <= 0) AS failed, count(*) FILTER (WHERE mttr_hours <= 0) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'repair_logs' AS table_name, 'repair_end' AS column_name, 'after_repair_start' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_end <= repair_start) AS failed, count(*) FILTER (WHERE repair_end <= repair_start) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'raw_checks' AS suite, 'telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) AS failed, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) = 0 AS success FROM telemetry
