-- Repairs of the selected components.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("repair_start" AT TIME ZONE 'UTC' AS "repair_start") FROM (
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT repair_id, component, severity, mttr_hours, parts_cost_usd, labor_cost_usd, repair_start FROM r WHERE component IN ('battery_pack', 'charging_system', 'hvac')
)
