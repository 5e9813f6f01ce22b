-- Current vehicle rows without those sharing a VIN.
-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE ("loaded_at" AT TIME ZONE 'UTC' AS "loaded_at") FROM (
WITH v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
shared AS (SELECT vin FROM v WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)
SELECT vehicle_id, vin, model, manufactured_date, battery_capacity_kwh, odometer_km, fleet_id, (SELECT max(landed_at) FROM vehicles) AS loaded_at FROM v WHERE vin NOT IN (SELECT vin FROM shared)
)
