-- Repairs that do not point at a resolved fault.
WITH r AS (SELECT DISTINCT repair_id, fault_id FROM repair_logs),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT r.repair_id, r.fault_id, CASE WHEN f.fault_id IS NULL THEN 'missing_fault' ELSE 'fault_not_resolved' END AS reason
FROM r LEFT JOIN f ON r.fault_id = f.fault_id
WHERE f.fault_id IS NULL OR f.resolved IS NOT TRUE
