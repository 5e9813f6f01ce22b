-- Rows after the stored mark, earliest landed per new telemetry_id.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("recorded_at" AT TIME ZONE 'UTC' AS "recorded_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT telemetry_id, vehicle_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km, charge_cycles, avg_regen_efficiency_pct, ota_version, ota_update_pending, hvac_hours, (SELECT max(landed_at) FROM telemetry) AS loaded_at FROM telemetry WHERE recorded_at > coalesce((SELECT max(last_loaded_at) FROM load_watermarks WHERE table_name = 'raw_telemetry'), TIMESTAMPTZ '2000-01-01 00:00:00+00') QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at) = 1
)
