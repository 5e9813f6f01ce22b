-- Repeated rows and values in key columns.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, coalesce(sum(n), 0) AS evaluated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, count(*) FILTER (WHERE n > 1) AS failed_values, count(*) FILTER (WHERE n > 1) = 0 AS success FROM (SELECT count(*) AS n FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS column_name, coalesce(sum(n), 0) AS evaluated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, count(*) FILTER (WHERE n > 1) AS failed_values, count(*) FILTER (WHERE n > 1) = 0 AS success FROM (SELECT count(*) AS n FROM vehicles WHERE vin IS NOT NULL GROUP BY vin)
UNION ALL
SELECT 'fault_codes' AS table_name, 'fault_id' AS column_name, coalesce(sum(n), 0) AS evaluated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, count(*) FILTER (WHERE n > 1) AS failed_values, count(*) FILTER (WHERE n > 1) = 0 AS success FROM (SELECT count(*) AS n FROM fault_codes WHERE fault_id IS NOT NULL GROUP BY fault_id)
UNION ALL
SELECT 'repair_logs' AS table_name, 'repair_id' AS column_name, coalesce(sum(n), 0) AS evaluated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, count(*) FILTER (WHERE n > 1) AS failed_values, count(*) FILTER (WHERE n > 1) = 0 AS success FROM (SELECT count(*) AS n FROM repair_logs WHERE repair_id IS NOT NULL GROUP BY repair_id)
UNION ALL
SELECT 'telemetry' AS table_name, 'telemetry_id' AS column_name, coalesce(sum(n), 0) AS evaluated, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, count(*) FILTER (WHERE n > 1) AS failed_values, count(*) FILTER (WHERE n > 1) = 0 AS success FROM (SELECT count(*) AS n FROM telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id)
