-- Faults that strike a vehicle while another of its faults is being repaired.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
repairs AS (
  SELECT *, epoch_us(repair_start) AS began, epoch_us(repair_start) + CAST(mttr_hours * 3600000000 AS BIGINT) AS ended
  FROM (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
  WHERE mttr_hours > 0 AND repair_end > repair_start
)
SELECT r.repair_id, f.fault_id, f.vehicle_id, r.service_center, r.component AS repaired_component, f.component, f.severity,
       f.occurred_at AT TIME ZONE 'UTC' AS occurred_at, (epoch_us(f.occurred_at) - r.began) / 3600000000 AS hours_into_repair
FROM repairs r JOIN faults f ON f.vehicle_id = r.vehicle_id
  AND epoch_us(f.occurred_at) >= r.began AND epoch_us(f.occurred_at) < r.ended AND f.fault_id IS DISTINCT FROM r.fault_id
