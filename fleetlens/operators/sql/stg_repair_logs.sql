-- Repairs counted once, positive time, ending after they start.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start", "repair_end" AT TIME ZONE 'UTC' AS "repair_end") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT repair_id, fault_id, vehicle_id, component, severity, repair_start, repair_end, mttr_hours,
       technician_id, service_center, parts_replaced, parts_cost_usd, labor_hours, labor_cost_usd,
       root_cause, warranty_claim AS is_warranty_claim
FROM r
WHERE mttr_hours > 0 AND repair_end > repair_start
)
