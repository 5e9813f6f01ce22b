-- NULL counts for every column of the four fleet tables.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vin IS NULL) AS failed, count(*) FILTER (WHERE vin IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'model' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE model IS NULL) AS failed, count(*) FILTER (WHERE model IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'manufactured_date' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE manufactured_date IS NULL) AS failed, count(*) FILTER (WHERE manufactured_date IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'battery_capacity_kwh' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_capacity_kwh IS NULL) AS failed, count(*) FILTER (WHERE battery_capacity_kwh IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'odometer_km' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE odometer_km IS NULL) AS failed, count(*) FILTER (WHERE odometer_km IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'fleet_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fleet_id IS NULL) AS failed, count(*) FILTER (WHERE fleet_id IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'landed_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE landed_at IS NULL) AS failed, count(*) FILTER (WHERE landed_at IS NULL) = 0 AS success FROM vehicles
UNION ALL
SELECT 'fault_codes' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fault_id IS NULL) AS failed, count(*) FILTER (WHERE fault_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'fault_code' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fault_code IS NULL) AS failed, count(*) FILTER (WHERE fault_code IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'component' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE component IS NULL) AS failed, count(*) FILTER (WHERE component IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'description' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE description IS NULL) AS failed, count(*) FILTER (WHERE description IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'severity' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NULL) AS failed, count(*) FILTER (WHERE severity IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'occurred_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE occurred_at IS NULL) AS failed, count(*) FILTER (WHERE occurred_at IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'odometer_at_fault_km' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE odometer_at_fault_km IS NULL) AS failed, count(*) FILTER (WHERE odometer_at_fault_km IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'resolved' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE resolved IS NULL) AS failed, count(*) FILTER (WHERE resolved IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'fault_codes' AS table_name, 'landed_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE landed_at IS NULL) AS failed, count(*) FILTER (WHERE landed_at IS NULL) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'repair_logs' AS table_name, 'repair_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_id IS NULL) AS failed, count(*) FILTER (WHERE repair_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'fault_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE fault_id IS NULL) AS failed, count(*) FILTER (WHERE fault_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'component' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE component IS NULL) AS failed, count(*) FILTER (WHERE component IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'severity' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NULL) AS failed, count(*) FILTER (WHERE severity IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'repair_start' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_start IS NULL) AS failed, count(*) FILTER (WHERE repair_start IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'repair_end' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_end IS NULL) AS failed, count(*) FILTER (WHERE repair_end IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours IS NULL) AS failed, count(*) FILTER (WHERE mttr_hours IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'technician_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE technician_id IS NULL) AS failed, count(*) FILTER (WHERE technician_id IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'service_center' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE service_center IS NULL) AS failed, count(*) FILTER (WHERE service_center IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'parts_replaced' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE parts_replaced IS NULL) AS failed, count(*) FILTER (WHERE parts_replaced IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'parts_cost_usd' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE parts_cost_usd IS NULL) AS failed, count(*) FILTER (WHERE parts_cost_usd IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'labor_hours' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE labor_hours IS NULL) AS failed, count(*) FILTER (WHERE labor_hours IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'labor_cost_usd' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE labor_cost_usd IS NULL) AS failed, count(*) FILTER (WHERE labor_cost_usd IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'root_cause' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE root_cause IS NULL) AS failed, count(*) FILTER (WHERE root_cause IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'warranty_claim' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE warranty_claim IS NULL) AS failed, count(*) FILTER (WHERE warranty_claim IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'repair_logs' AS table_name, 'landed_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE landed_at IS NULL) AS failed, count(*) FILTER (WHERE landed_at IS NULL) = 0 AS success FROM repair_logs
UNION ALL
SELECT 'telemetry' AS table_name, 'telemetry_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE telemetry_id IS NULL) AS failed, count(*) FILTER (WHERE telemetry_id IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'vehicle_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE vehicle_id IS NULL) AS failed, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'recorded_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE recorded_at IS NULL) AS failed, count(*) FILTER (WHERE recorded_at IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'battery_soh_pct' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_soh_pct IS NULL) AS failed, count(*) FILTER (WHERE battery_soh_pct IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'battery_temp_c' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE battery_temp_c IS NULL) AS failed, count(*) FILTER (WHERE battery_temp_c IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'motor_temp_c' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE motor_temp_c IS NULL) AS failed, count(*) FILTER (WHERE motor_temp_c IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'odometer_km' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE odometer_km IS NULL) AS failed, count(*) FILTER (WHERE odometer_km IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'charge_cycles' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE charge_cycles IS NULL) AS failed, count(*) FILTER (WHERE charge_cycles IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'avg_regen_efficiency_pct' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NULL) AS failed, count(*) FILTER (WHERE avg_regen_efficiency_pct IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'ota_version' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE ota_version IS NULL) AS failed, count(*) FILTER (WHERE ota_version IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'ota_update_pending' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE ota_update_pending IS NULL) AS failed, count(*) FILTER (WHERE ota_update_pending IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'hvac_hours' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE hvac_hours IS NULL) AS failed, count(*) FILTER (WHERE hvac_hours IS NULL) = 0 AS success FROM telemetry
UNION ALL
SELECT 'telemetry' AS table_name, 'landed_at' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE landed_at IS NULL) AS failed, count(*) FILTER (WHERE landed_at IS NULL) = 0 AS success FROM telemetry
