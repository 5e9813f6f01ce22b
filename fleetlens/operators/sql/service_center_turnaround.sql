-- Hours from fault to repair start per service center and repair month.
WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1),
f AS (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1),
j AS (SELECT r.service_center, r.repair_start,
             (epoch_us(r.repair_start) - epoch_us(f.occurred_at)) / 3.6e9 AS hours
      FROM r JOIN f ON r.fault_id = f.fault_id
      WHERE r.repair_start IS NOT NULL AND f.occurred_at IS NOT NULL)
SELECT service_center, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS period_month,
       count(*) AS repairs, avg(hours) AS mean_hours_to_repair, max(hours) AS max_hours_to_repair
FROM j GROUP BY ALL
