-- Each staged fault with its vehicle's last reading and last charging session before it.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (occurred_at AT TIME ZONE 'UTC' AS occurred_at, recorded_at AT TIME ZONE 'UTC' AS recorded_at, started_at AT TIME ZONE 'UTC' AS started_at) FROM (
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
reading AS (
  SELECT f.fault_id, t.* FROM faults f JOIN (
    SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1
  ) t ON t.vehicle_id = f.vehicle_id AND t.recorded_at < f.occurred_at
  QUALIFY row_number() OVER (PARTITION BY f.fault_id ORDER BY t.recorded_at DESC, t.telemetry_id DESC) = 1
),
session AS (
  SELECT f.fault_id, c.session_id, c.charger_type, c.started_at
  FROM faults f JOIN charging_sessions c ON c.vehicle_id = f.vehicle_id AND c.started_at < f.occurred_at
  QUALIFY row_number() OVER (PARTITION BY f.fault_id ORDER BY c.started_at DESC, c.session_id DESC) = 1
)
SELECT f.fault_id, f.vehicle_id, f.component, f.occurred_at, r.telemetry_id, r.recorded_at, r.battery_soh_pct,
       r.battery_temp_c, r.motor_temp_c, r.ota_version, s.session_id, s.charger_type, s.started_at
FROM faults f LEFT JOIN reading r USING (fault_id) LEFT JOIN session s USING (fault_id)
WHERE f.occurred_at IS NOT NULL
)
