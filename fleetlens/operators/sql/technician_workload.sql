-- Repairs, labor hours, mean repair time and spend per technician and repair month.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT technician_id, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS period_month,
       count(*) AS repairs, CAST(coalesce(sum(labor_hours), 0) AS DECIMAL(18, 2)) AS labor_hours,
       CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS avg_mttr_hours,
       CAST(coalesce(sum(parts_cost_usd + labor_cost_usd), 0) AS DECIMAL(22, 2)) AS total_cost,
       count(*) FILTER (WHERE warranty_claim) AS warranty_repairs
FROM r GROUP BY ALL
