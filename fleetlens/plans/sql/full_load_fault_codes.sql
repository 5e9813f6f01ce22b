-- One row per fault_id, latest landed, stamped with the data cut-off.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT fault_id, vehicle_id, fault_code, component, description, severity, occurred_at, odometer_at_fault_km, resolved, (SELECT max(landed_at) FROM fault_codes) AS loaded_at FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1
)
