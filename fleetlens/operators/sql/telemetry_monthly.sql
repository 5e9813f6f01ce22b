-- Monthly telemetry summary per vehicle from staged readings.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1)
SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
       CAST(round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS avg_battery_soh_pct,
       CAST(min(battery_soh_pct) AS DECIMAL(5, 2)) AS min_battery_soh_pct,
       CAST(round(CAST(avg(battery_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_battery_temp_c,
       CAST(round(CAST(avg(motor_temp_c) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_motor_temp_c,
       CAST(round(CAST(avg(avg_regen_efficiency_pct) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_regen_efficiency_pct,
       max(charge_cycles) AS max_charge_cycles,
       bool_or(ota_update_pending) AS has_pending_ota
FROM t WHERE battery_soh_pct BETWEEN 0 AND 100
GROUP BY ALL
