-- Per vehicle, the slope of rounded monthly mean battery health over the month index.
WITH t AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY telemetry_id ORDER BY landed_at DESC) = 1),
m AS (SELECT vehicle_id, CAST(date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
             CAST(round(CAST(avg(battery_soh_pct) AS DECIMAL(18, 6)), 2) AS DOUBLE) AS soh
      FROM t WHERE battery_soh_pct BETWEEN 0 AND 100 GROUP BY ALL)
SELECT vehicle_id, count(*) AS months_observed, min(period_month) AS first_month, max(period_month) AS last_month,
       regr_slope(soh, CAST(year(period_month) * 12 + month(period_month) AS DOUBLE)) AS soh_slope_per_month
FROM m WHERE vehicle_id IS NOT NULL AND period_month IS NOT NULL AND soh IS NOT NULL
GROUP BY vehicle_id HAVING count(*) >= 3
