-- Values outside the accepted sets.
SELECT 'fault_codes' AS table_name, 'severity' AS column_name, 'accepted_values' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) AS failed, count(*) FILTER (WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low')) = 0 AS success FROM fault_codes
UNION ALL
SELECT 'repair_logs' AS table_name, 'root_cause' AS column_name, 'accepted_values' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE root_cause IS NOT NULL AND root_cause NOT IN ('manufacturing_defect', 'wear_and_tear', 'software_bug', 'user_error', 'environmental', 'unknown')) AS failed, count(*) FILTER (WHERE root_cause IS NOT NULL AND root_cause NOT IN ('manufacturing_defect', 'wear_and_tear', 'software_bug', 'user_error', 'environmental', 'unknown')) = 0 AS success FROM repair_logs
