-- Every version of each vehicle with its period of validity.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH deliveries AS (
  SELECT *, row(vin, model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id) AS state FROM vehicles
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, landed_at) = 1
),
versions AS (
  SELECT * FROM deliveries
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state
)
SELECT vehicle_id, vin, model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1 AS is_current
FROM versions WINDOW w AS (PARTITION BY vehicle_id ORDER BY landed_at)
)
