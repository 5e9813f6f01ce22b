-- One row per telemetry_id, latest landed, stamped with the data cut-off.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("recorded_at" AT TIME ZONE 'UTC' AS "recorded_at", "loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT telemetry_id, vehicle_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km, charge_cycles, avg_regen_efficiency_pct, ota_version, ota_update_pending, hvac_hours, (SELECT max(landed_at) FROM telemetry) AS loaded_at FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1
)
