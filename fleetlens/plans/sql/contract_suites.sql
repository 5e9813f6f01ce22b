-- The fifteen data contracts.
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fault_id IS NULL) AS failed, count(*) FILTER (WHERE fault_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, 'fault_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM fault_codes) AS evaluated, coalesce(sum(n), 0) AS failed, coalesce(sum(n), 0) = 0 AS success FROM (SELECT count(*) AS n FROM fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id HAVING count(*) > 1)
UNION ALL
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, 'severity' AS column_name, 'accepted_values' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) AS failed, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS rule, count(*) AS evaluated, CASE WHEN count(*) BETWEEN 1000 AND 20000 THEN 0 ELSE 1 END AS failed, CASE WHEN count(*) BETWEEN 1000 AND 20000 THEN 0 ELSE 1 END = 0 AS success FROM fault_codes
UNION ALL
SELECT 'contracts' AS suite, 'fault_codes' AS table_name, 'odometer_at_fault_km' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE odometer_at_fault_km IS NOT NULL AND (odometer_at_fault_km < 0)) AS failed, count(*) FILTER (WHERE odometer_at_fault_km IS NOT NULL AND (odometer_at_fault_km < 0)) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'contracts' AS suite, 'repair_logs' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_id IS NULL) AS failed, count(*) FILTER (WHERE repair_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'contracts' AS suite, 'repair_logs' AS table_name, 'repair_id' AS column_name, 'unique' AS rule, (SELECT count(*) FROM repair_logs) AS evaluated, coalesce(sum(n), 0) AS failed, coalesce(sum(n), 0) = 0 AS success FROM (SELECT count(*) AS n FROM repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id HAVING count(*) > 1)
UNION ALL
SELECT 'contracts' AS suite, 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours IS NOT NULL AND (mttr_hours < 0.01 OR mttr_hours > 1000)) AS failed, count(*) FILTER (WHERE mttr_hours IS NOT NULL AND (mttr_hours < 0.01 OR mttr_hours > 1000)) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'contracts' AS suite, 'repair_logs' AS table_name, 'parts_cost_usd' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE parts_cost_usd IS NOT NULL AND (parts_cost_usd < 0)) AS failed, count(*) FILTER (WHERE parts_cost_usd IS NOT NULL AND (parts_cost_usd < 0)) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'contracts' AS suite, 'repair_logs' AS table_name, 'root_cause' AS column_name, 'accepted_values' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE root_cause IS NOT NULL AND root_cause NOT IN ('manufacturing_defect', 'wear_and_tear', 'software_bug', 'user_error', 'environmental', 'unknown')) AS failed, count(*) FILTER (WHERE root_cause IS NOT NULL AND root_cause NOT IN ('manufacturing_defect', 'wear_and_tear', 'software_bug', 'user_error', 'environmental', 'unknown')) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'contracts' AS suite, 'telemetry' AS table_name, 'telemetry_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE telemetry_id IS NULL) AS failed, count(*) FILTER (WHERE telemetry_id IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'contracts' AS suite, 'telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) AS failed, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) = 0 AS success FROM telemetry
UNION ALL
SELECT 'contracts' AS suite, 'telemetry' AS table_name, 'battery_temp_c' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_temp_c IS NOT NULL AND (battery_temp_c < -20 OR battery_temp_c > 80)) AS failed, count(*) FILTER (WHERE battery_temp_c IS NOT NULL AND (battery_temp_c < -20 OR battery_temp_c > 80)) = 0 AS success FROM telemetry
UNION ALL
SELECT 'contracts' AS suite, 'telemetry' AS table_name, 'avg_regen_efficiency_pct' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NOT NULL AND (avg_regen_efficiency_pct < 0 OR avg_regen_efficiency_pct > 100)) AS failed, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NOT NULL AND (avg_regen_efficiency_pct < 0 OR avg_regen_efficiency_pct > 100)) = 0 AS success FROM telemetry
