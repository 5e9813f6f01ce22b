-- Stored marks after one incremental run of the four raw tables.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("last_loaded_at" AT TIME ZONE 'UTC' AS "last_loaded_at", "updated_at" AT TIME ZONE 'UTC' AS "updated_at") FROM (
SELECT table_name,
  CASE table_name
    WHEN 'raw_fault_codes' THEN greatest(last_loaded_at, (SELECT max(occurred_at) FROM fault_codes))
    WHEN 'raw_repair_logs' THEN greatest(last_loaded_at, (SELECT max(repair_start) FROM repair_logs))
    WHEN 'raw_telemetry' THEN greatest(last_loaded_at, (SELECT max(recorded_at) FROM telemetry))
    WHEN 'raw_vehicles' THEN greatest((SELECT max(landed_at) FROM vehicles), (SELECT max(landed_at) FROM fault_codes), (SELECT max(landed_at) FROM repair_logs), (SELECT max(landed_at) FROM telemetry))
    ELSE last_loaded_at END AS last_loaded_at,
  CAST(CASE table_name
    WHEN 'raw_fault_codes' THEN (SELECT count(DISTINCT fault_id) FROM fault_codes WHERE occurred_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_fault_codes'), TIMESTAMPTZ '2000-01-01 00:00:00+00') AND severity IN ('critical', 'high', 'medium', 'low'))
    WHEN 'raw_repair_logs' THEN (SELECT count(DISTINCT repair_id) FROM repair_logs WHERE repair_start > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_repair_logs'), TIMESTAMPTZ '2000-01-01 00:00:00+00'))
    WHEN 'raw_telemetry' THEN (SELECT count(DISTINCT telemetry_id) FROM telemetry WHERE recorded_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00'))
    WHEN 'raw_vehicles' THEN (SELECT count(DISTINCT vehicle_id) FROM vehicles)
    ELSE rows_loaded END AS INTEGER) AS rows_loaded,
  greatest((SELECT max(landed_at) FROM vehicles), (SELECT max(landed_at) FROM fault_codes), (SELECT max(landed_at) FROM repair_logs), (SELECT max(landed_at) FROM telemetry)) AS updated_at
FROM load_watermarks
)
