-- Values outside inclusive bounds.
SELECT 'telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) AS failed, count(*) FILTER (WHERE battery_soh_pct IS NOT NULL AND (battery_soh_pct < 0 OR battery_soh_pct > 100)) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'battery_temp_c' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_temp_c IS NOT NULL AND (battery_temp_c < -20 OR battery_temp_c > 80)) AS failed, count(*) FILTER (WHERE battery_temp_c IS NOT NULL AND (battery_temp_c < -20 OR battery_temp_c > 80)) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'avg_regen_efficiency_pct' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NOT NULL AND (avg_regen_efficiency_pct < 0 OR avg_regen_efficiency_pct > 100)) AS failed, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NOT NULL AND (avg_regen_efficiency_pct < 0 OR avg_regen_efficiency_pct > 100)) = 0 AS success FROM telemetry
UNION ALL
SELECT 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours IS NOT NULL AND (mttr_hours < 0.01 OR mttr_hours > 1000)) AS failed, count(*) FILTER (WHERE mttr_hours IS NOT NULL AND (mttr_hours < 0.01 OR mttr_hours > 1000)) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'parts_cost_usd' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE parts_cost_usd IS NOT NULL AND (parts_cost_usd < 0)) AS failed, count(*) FILTER (WHERE parts_cost_usd IS NOT NULL AND (parts_cost_usd < 0)) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'fault_codes' AS table_name, 'odometer_at_fault_km' AS column_name, 'range' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE odometer_at_fault_km IS NOT NULL AND (odometer_at_fault_km < 0)) AS failed, count(*) FILTER (WHERE odometer_at_fault_km IS NOT NULL AND (odometer_at_fault_km < 0)) = 0 AS success FROM fault_codes
