-- One reading per id with battery health in 0-100.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("recorded_at" AT TIME ZONE 'UTC' AS "recorded_at") FROM (
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1)
SELECT telemetry_id, vehicle_id, recorded_at, battery_soh_pct, battery_temp_c, motor_temp_c, odometer_km,
       charge_cycles, avg_regen_efficiency_pct AS regen_efficiency_pct, ota_version, ota_update_pending, hvac_hours
FROM t
WHERE battery_soh_pct BETWEEN 0 AND 100
)
