-- Latest version per fault, with a vehicle and an exactly valid severity.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT fault_id, vehicle_id, fault_code, component, description AS fault_description, severity,
       occurred_at, odometer_at_fault_km, resolved AS is_resolved
FROM f
WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
)
