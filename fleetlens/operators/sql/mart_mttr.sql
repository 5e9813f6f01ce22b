-- Repair time and cost statistics per component, severity and repair month.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
sr AS (SELECT *, parts_cost_usd + labor_cost_usd AS cost,
              CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS m
       FROM r WHERE mttr_hours > 0 AND repair_end > repair_start)
SELECT component, severity, m AS period_month,
       CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS avg_mttr_hours,
       CAST(round(CAST(quantile_cont(CAST(mttr_hours AS DOUBLE), 0.5) AS DECIMAL(18, 6)), 2) AS DECIMAL(10, 2)) AS median_mttr_hours,
       CAST(min(mttr_hours) AS DECIMAL(10, 2)) AS min_mttr_hours,
       CAST(max(mttr_hours) AS DECIMAL(10, 2)) AS max_mttr_hours,
       count(*) AS total_repairs,
       CAST(sum(cost) AS DECIMAL(21, 2)) AS total_cost,
       CAST(round(CAST(avg(cost) AS DECIMAL(18, 6)), 2) AS DECIMAL(15, 2)) AS avg_repair_cost,
       count(*) FILTER (WHERE warranty_claim) AS warranty_claims
FROM sr GROUP BY ALL
