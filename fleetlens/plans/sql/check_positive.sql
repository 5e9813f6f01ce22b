-- Repairs with zero or negative repair time.
SELECT 'repair_logs' AS table_name, 'mttr_hours' AS column_name, 'positive' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE mttr_hours <= 0) AS failed, count(*) FILTER (WHERE mttr_hours <= 0) = 0 AS success FROM repair_logs
