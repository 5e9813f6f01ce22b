-- Monthly fault counts by severity and resolution per vehicle and component.
WITH f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
v AS (SELECT * FROM vehicles QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY landed_at DESC) = 1),
e AS (SELECT f.*, v.model AS vehicle_model, v.fleet_id,
             CAST(date_trunc('month', f.occurred_at AT TIME ZONE 'UTC') AS DATE) AS m,
             date_part('year', age(f.occurred_at AT TIME ZONE 'UTC', CAST(v.manufactured_date AS TIMESTAMP))) AS age_y
      FROM f LEFT JOIN v ON f.vehicle_id = v.vehicle_id
      WHERE f.vehicle_id IS NOT NULL AND f.severity IN ('critical', 'high', 'medium', 'low'))
SELECT vehicle_id, vehicle_model, fleet_id, component, m AS period_month,
       count(*) AS total_faults,
       count(*) FILTER (WHERE severity = 'critical') AS critical_faults,
       count(*) FILTER (WHERE severity = 'high') AS high_faults,
       count(*) FILTER (WHERE severity = 'medium') AS medium_faults,
       count(*) FILTER (WHERE severity = 'low') AS low_faults,
       count(*) FILTER (WHERE resolved) AS resolved_faults,
       count(*) FILTER (WHERE NOT resolved) AS open_faults,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE NOT resolved) / count(*) AS DECIMAL(18, 6)), 2) AS DECIMAL(5, 2)) AS open_rate_pct,
       CAST(round(CAST(avg(age_y) AS DECIMAL(18, 6)), 1) AS DECIMAL(5, 1)) AS avg_vehicle_age_years
FROM e GROUP BY ALL
