-- Repairs ending at or before they start.
SELECT 'repair_logs' AS table_name, 'repair_end' AS column_name, 'after_repair_start' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE repair_end <= repair_start) AS failed, count(*) FILTER (WHERE repair_end <= repair_start) = 0 AS success FROM repair_logs
