-- Faults per vehicle-month by the OTA version of the vehicle's latest reading that month.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
v AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month, ota_version
      FROM t WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL AND ota_version IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE)
                                 ORDER BY recorded_at DESC, ota_version DESC) = 1),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
fm AS (SELECT vehicle_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              count(*) AS n, count(*) FILTER (WHERE component = 'ota_module') AS n_ota
       FROM f WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low') GROUP BY ALL)
SELECT v.ota_version, count(*) AS vehicle_months, CAST(coalesce(sum(fm.n), 0) AS BIGINT) AS faults,
       CAST(coalesce(sum(fm.n_ota), 0) AS BIGINT) AS ota_module_faults,
       CAST(coalesce(sum(fm.n), 0) AS DOUBLE) / count(*) AS faults_per_vehicle_month
FROM v LEFT JOIN fm ON v.vehicle_id = fm.vehicle_id AND v.period_month = fm.period_month
GROUP BY v.ota_version
