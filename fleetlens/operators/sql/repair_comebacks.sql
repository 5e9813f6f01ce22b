-- Repairs after which the same component of the vehicle failed again within 30 days.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
repairs AS (
  SELECT * FROM (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
  WHERE mttr_hours > 0 AND repair_end > repair_start AND vehicle_id IS NOT NULL AND component IS NOT NULL
    AND repair_end + INTERVAL 30 DAY <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
followed AS (
  SELECT r.repair_id, any_value(r.service_center) AS service_center, any_value(r.component) AS component,
         (epoch_us(min(f.occurred_at)) - epoch_us(any_value(r.repair_end))) / 86400000000 AS days
  FROM repairs r LEFT JOIN faults f ON f.vehicle_id = r.vehicle_id AND f.component = r.component
    AND f.occurred_at > r.repair_end AND f.occurred_at <= r.repair_end + INTERVAL 30 DAY
  GROUP BY r.repair_id
)
SELECT service_center, component, count(*) AS repairs, count(days) AS comebacks,
       100.0::DOUBLE * count(days) / count(*) AS comeback_pct, avg(days) AS mean_days_to_comeback
FROM followed GROUP BY ALL
