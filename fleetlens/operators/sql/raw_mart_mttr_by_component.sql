-- Mean and median repair hours per component, severity and month, no staging filter.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
SELECT component, severity, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS period_month,
       CAST(round(CAST(avg(mttr_hours) AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)) AS avg_mttr_hours,
       CAST(round(CAST(quantile_cont(CAST(mttr_hours AS DOUBLE), 0.5) AS DECIMAL(18, 6)), 2) AS DECIMAL(8, 2)) AS median_mttr_hours,
       CAST(count(*) AS INTEGER) AS total_repairs
FROM r GROUP BY ALL
