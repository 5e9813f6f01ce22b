-- Kaplan-Meier estimate of the days from a fault to the next one of the same vehicle and component.
WITH faults AS (
  SELECT * FROM (SELECT * FROM fault_codes QUALIFY row_number() OVER (PARTITION BY fault_id ORDER BY landed_at DESC) = 1)
  WHERE vehicle_id IS NOT NULL AND severity IN ('critical', 'high', 'medium', 'low')
),
moments AS (
  SELECT DISTINCT vehicle_id, component, occurred_at FROM faults
  WHERE component IS NOT NULL AND occurred_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
followed AS (
  SELECT *, lead(occurred_at) OVER (PARTITION BY vehicle_id, component ORDER BY occurred_at) AS next FROM moments
),
spells AS (
  SELECT component, next IS NOT NULL AS failed,
         (epoch_us(coalesce(next, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(occurred_at)) // 86400000000 AS day
  FROM followed
),
days AS (
  SELECT component, day, count(*) FILTER (failed) AS failures,
         sum(count(*)) OVER (PARTITION BY component ORDER BY day DESC) AS at_risk
  FROM spells GROUP BY component, day
)
SELECT component, CAST(day AS INT) AS day, CAST(at_risk AS BIGINT) AS at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY component ORDER BY day) AS survival
FROM days WHERE failures > 0
