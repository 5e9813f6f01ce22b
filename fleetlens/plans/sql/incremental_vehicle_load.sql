-- Every vehicle's first landed version into an empty dimension.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
SELECT vehicle_id, vin, model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id, (SELECT max(landed_at) FROM vehicles) AS loaded_at FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at) = 1
)
