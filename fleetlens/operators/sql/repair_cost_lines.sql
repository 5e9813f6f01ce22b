-- One cost line per repair.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT component, severity, service_center, root_cause, warranty_claim AS is_warranty_claim, parts_cost_usd, labor_cost_usd, CAST(parts_cost_usd + labor_cost_usd AS DECIMAL(11, 2)) AS total_cost, repair_start FROM r
)
