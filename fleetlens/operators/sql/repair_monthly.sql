-- Monthly repair spend, mean time and count per vehicle by repair month.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT vehicle_id, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS period_month,
       CAST(sum(parts_cost_usd + labor_cost_usd) AS DECIMAL(21, 2)) AS total_repair_cost,
       CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS avg_mttr_hours,
       count(*) AS total_repairs
FROM r WHERE mttr_hours > 0 AND repair_end > repair_start
GROUP BY ALL
