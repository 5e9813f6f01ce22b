-- Staged repairs with cost, month, their fault's code and time, the vehicle's model and fleet.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start", "repair_end" AT TIME ZONE 'UTC' AS "repair_end", "fault_occurred_at" AT TIME ZONE 'UTC' AS "fault_occurred_at") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
sr AS (SELECT * FROM r WHERE mttr_hours > 0 AND repair_end > repair_start),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
sf AS (SELECT * FROM f WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1)
SELECT sr.repair_id, sr.fault_id, sr.vehicle_id, sr.component, sr.severity, sr.repair_start, sr.repair_end,
       sr.mttr_hours, sr.technician_id, sr.service_center, sr.parts_replaced, sr.parts_cost_usd, sr.labor_hours,
       sr.labor_cost_usd, sr.root_cause, sr.warranty_claim AS is_warranty_claim,
       CAST(sr.parts_cost_usd + sr.labor_cost_usd AS DECIMAL(11, 2)) AS total_repair_cost,
       CAST(date_trunc('month', sr.repair_start AT TIME ZONE 'UTC') AS DATE) AS repair_month,
       sf.fault_code, sf.occurred_at AS fault_occurred_at, v.model AS vehicle_model, v.fleet_id
FROM sr LEFT JOIN sf ON sr.fault_id = sf.fault_id LEFT JOIN v ON sr.vehicle_id = v.vehicle_id
)
