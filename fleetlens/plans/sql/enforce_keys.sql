-- Key values that are NULL or held by two or more rows.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, vehicle_id AS key_value, count(*) AS row_count FROM vehicles GROUP BY vehicle_id HAVING vehicle_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS column_name, vin AS key_value, count(*) AS row_count FROM vehicles GROUP BY vin HAVING vin IS NULL OR count(*) > 1
UNION ALL
SELECT 'fault_codes' AS table_name, 'fault_id' AS column_name, fault_id AS key_value, count(*) AS row_count FROM fault_codes GROUP BY fault_id HAVING fault_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'repair_logs' AS table_name, 'repair_id' AS column_name, repair_id AS key_value, count(*) AS row_count FROM repair_logs GROUP BY repair_id HAVING repair_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'telemetry' AS table_name, 'telemetry_id' AS column_name, telemetry_id AS key_value, count(*) AS row_count FROM telemetry GROUP BY telemetry_id HAVING telemetry_id IS NULL OR count(*) > 1
