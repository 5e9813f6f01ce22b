-- Unweighted fleet mean of rounded per-vehicle monthly battery health.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
vm AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
              round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS soh
       FROM t WHERE battery_soh_pct BETWEEN 0 AND 100 GROUP BY ALL)
SELECT period_month, avg(CAST(soh AS DOUBLE)) AS avg_battery_soh_pct, avg(CAST(soh AS DOUBLE)) < 80 AS below_threshold
FROM vm GROUP BY 1
