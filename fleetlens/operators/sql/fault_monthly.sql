-- Monthly fault and critical counts per vehicle from staged faults.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
SELECT vehicle_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS period_month,
       count(*) AS total_faults, count(*) FILTER (WHERE severity = 'critical') AS critical_faults
FROM f WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
GROUP BY ALL
