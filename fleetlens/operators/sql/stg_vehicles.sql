-- Current vehicle rows, model renamed.
SELECT vehicle_id, vin, model AS vehicle_model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id
FROM vehicles
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1
