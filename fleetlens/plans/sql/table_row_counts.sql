-- Rows and distinct keys per table.
SELECT 'vehicles' AS table_name, count(*) AS landed_rows, count(DISTINCT vehicle_id) AS distinct_keys FROM vehicles
UNION ALL
SELECT 'fault_codes' AS table_name, count(*) AS landed_rows, count(DISTINCT fault_id) AS distinct_keys FROM fault_codes
UNION ALL
SELECT 'repair_logs' AS table_name, count(*) AS landed_rows, count(DISTINCT repair_id) AS distinct_keys FROM repair_logs
UNION ALL
SELECT 'telemetry' AS table_name, count(*) AS landed_rows, count(DISTINCT telemetry_id) AS distinct_keys FROM telemetry
UNION ALL
SELECT 'landing_records' AS table_name, count(*) AS landed_rows, count(DISTINCT record_id) AS distinct_keys FROM landing_records
UNION ALL
SELECT 'load_watermarks' AS table_name, count(*) AS landed_rows, count(DISTINCT table_name) AS distinct_keys FROM load_watermarks
