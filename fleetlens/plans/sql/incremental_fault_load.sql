-- Rows after the stored mark, earliest landed per new fault_id.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT fault_id, vehicle_id, fault_code, component, description, severity, occurred_at, odometer_at_fault_km, resolved, (SELECT max(landed_at) FROM fault_codes) AS loaded_at FROM fault_codes WHERE occurred_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00') AND severity IN ('critical', 'high', 'medium', 'low') QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at) = 1
)
