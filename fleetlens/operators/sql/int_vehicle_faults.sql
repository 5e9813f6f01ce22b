-- Staged faults with vehicle attributes, month and completed years of age.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("occurred_at" AT TIME ZONE 'UTC' AS "occurred_at") FROM (
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1)
SELECT f.fault_id, f.vehicle_id, f.fault_code, f.component, f.description AS fault_description, f.severity,
       f.occurred_at, f.odometer_at_fault_km, f.resolved AS is_resolved,
       CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS fault_month,
       v.model AS vehicle_model, v.fleet_id, v.battery_capacity_kwh, v.manufactured_date,
       CAST(date_part('year', age(f.occurred_at AT TIME ZONE 'UTC', CAST(v.manufactured_date AS TIMESTAMP))) AS INTEGER) AS vehicle_age_years
FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low')
)
